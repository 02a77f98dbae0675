"""Detailed analyses of score gaps and distributions. Functions accept Silver rows, whether persisted or not."""
