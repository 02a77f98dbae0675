"""Small test inputs for the corpus operators. All texts, insults, sites and chats in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wa zen".split()
INSULTS = ["dimwit", "numbskull", "blockhead", "nitwit"]


def table(spark, rows, schema_ddl: str, partitions: int = 3):
    schema = StructType.fromDDL(schema_ddl)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(partitions)


def make_documents(spark, texts):
    return table(spark, enumerate(texts), "doc_id long, text string")


def labels(spark, values):
    return table(spark, enumerate(values), "doc_id long, label int")


def add_conflicting_columns(df, *names: str):
    """Add columns whose names collide with those an operator creates or uses internally."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 12))).capitalize() + "."
        for _ in range(num_sentences)
    )


def add_insults(rng: random.Random, text: str) -> str:
    tokens = text.split()
    tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def make_low_quality_text(rng: random.Random, text: str) -> str:
    tokens = text.split()
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            "### ".join(tokens),
            " ".join(tokens[:2] * 30),
        ]
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst in edges if component_ids[src] != component_ids[dst]
    ]:
        for src, dst in unmerged_edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids
