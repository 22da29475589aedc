"""Reusable table operators built from Spark's DataFrame API."""

from beatline.operators.nearest import nearest_sites, sites_within
from beatline.operators.ranking import number_rows, sort_small_result, top_k, top_n_per_group

__all__ = ["nearest_sites", "number_rows", "sites_within", "sort_small_result", "top_k", "top_n_per_group"]
