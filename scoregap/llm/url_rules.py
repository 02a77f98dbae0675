"""Apply URL allow and block rules using a sort-merge range join.

A host's labels are reversed, so `blog.example.org` becomes the join key `org.example.blog.`. A host and all its
subdomains then share a key prefix and form an interval, and any two such intervals are nested or disjoint. URLs and
rules are sorted together and matched in a single pass, using a stack of the hosts whose intervals are open.

Neither table is broadcast. The key space is range-partitioned, splitting large hosts where needed, and each rule is
replicated to every range that its interval overlaps.
"""

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoregap.operators.frames import with_columns, project
from scoregap.operators.staging import stage

_URL_PATTERN = r"'://([^/?#]*)([^?#]*)'"
_REVERSED_HOST_KEY = r"concat(array_join(reverse(split(host, '[.]')), '.'), '.')"

# Keys sampled per range to estimate the range boundaries. These affect only load balancing, not the results.
_SAMPLES_PER_RANGE = 50


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


@dataclass
class _HostRules:
    """The rules for one host: a verdict per path prefix, and the distinct prefix lengths."""

    key: str
    host: str
    verdicts: dict[str, str] = field(default_factory=dict)
    lengths: set[int] = field(default_factory=set)

    def add(self, path: str, verdict: str) -> None:
        if self.verdicts.get(path) != "block":
            self.verdicts[path] = verdict
        self.lengths.add(len(path))

    def matches(self, path: str) -> Iterator[tuple[int, int, str, str]]:
        """Yield (rule length, host length, rule name, verdict) for each rule that matches `path`."""
        for prefix in (path[:length] for length in self.lengths):
            if prefix in self.verdicts:
                yield len(self.host) + len(prefix), len(
                    self.host
                ), self.host + prefix, self.verdicts[prefix]


def _match_sorted_urls(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match URLs to rules. Rows must be sorted by key, with rules (non-null verdict) before URLs of the same key."""
    stack: list[_HostRules] = []
    for batch in batches:
        rule_names, verdicts = [], []
        for key, host, path, verdict in zip(
            *(batch[name].to_pylist() for name in ("key", "host", "path", "verdict"))
        ):
            while stack and not key.startswith(stack[-1].key):
                stack.pop()
            if verdict is None:
                *_, name, decision = max(
                    (m for entry in stack for m in entry.matches(path)),
                    default=(None, None),
                )
                rule_names.append(name)
                verdicts.append(decision)
                continue
            if not stack or stack[-1].key != key:
                stack.append(_HostRules(key, host))
            stack[-1].add(path, verdict)
        urls = batch.filter(batch["verdict"].is_null()).select(
            ["page_id", "host", "path"]
        )
        urls_with_rule = urls.append_column("rule", pa.array(rule_names, pa.string()))
        yield urls_with_rule.append_column("verdict", pa.array(verdicts, pa.string()))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return each page's `page_id`, the `host` and `path` of its `url`, the matching `rule` and the `verdict`.

    A rule has a `host`, a `path` and a `verdict` (allow or block). It matches URLs on that host or its subdomains by
    path prefix. The longest rule takes precedence, then the longer host, then block. Unmatched URLs get a null rule
    and the `default` verdict. ASCII letters in hosts are lower-cased; ports and user names count as part of the host.

    A URL that is null or has no `://` gets an empty host and path. A rule with a null path matches every path, and
    one with a null host or an invalid verdict is ignored. Duplicate pages are preserved, duplicate rules count once,
    and other columns are ignored. Either table may be empty.
    """
    url_part = (
        f"regexp_extract(make_valid_utf8(coalesce(url, '')), {_URL_PATTERN}, {{}})"
    )
    urls = project(
        pages, "page_id", host=_lower_ascii(url_part.format(1)), path=url_part.format(2)
    )
    valid_rules = rules.filter("host IS NOT NULL AND verdict IN ('allow', 'block')")
    rules = project(
        valid_rules, "verdict", host=_lower_ascii("host"), path="coalesce(path, '')"
    )
    keyed = stage(
        with_columns(
            urls.unionByName(rules, allowMissingColumns=True), key=_REVERSED_HOST_KEY
        )
    )

    # Salt the key so a large host can span several ranges. A salted key still falls within its host's interval.
    row_hash = F.xxhash64("page_id", "host", "path")
    salted = F.concat("key", F.lit(" "), F.hex(row_hash))
    n_samples = (
        int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _SAMPLES_PER_RANGE
    )
    sample = keyed.frame.filter(
        F.pmod(row_hash, F.lit(keyed.rows + 1)) < n_samples
    ).select(F.left(salted, F.lit(300)))
    boundaries = sorted(sample.distinct().toArrow()[0].to_pylist())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_left(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    is_url = F.col("verdict").isNull()
    upper_bound = F.expr("concat(left(key, length(key) - 1), '/')")
    first, last = (
        get_range_id(F.when(is_url, salted).otherwise(bound))
        for bound in (F.col("key"), upper_bound)
    )
    partitioned = keyed.frame.withColumn(
        "key_range", F.explode(F.sequence(first, last))
    ).repartition("key_range")
    output_schema = with_columns(
        urls, rule="string(NULL)", verdict="string(NULL)"
    ).schema
    result = partitioned.sortWithinPartitions("key_range", "key", is_url).mapInArrow(
        _match_sorted_urls, output_schema
    )
    return result.fillna({"verdict": default})
