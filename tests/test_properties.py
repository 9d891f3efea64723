"""Job results do not depend on how the inputs are partitioned or ordered."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from custmart.config import RunParams
from custmart.plans import extracts as ex
from custmart.plans.feed import build_customer_feed
from custmart.plans.mart import build_account_mart
from custmart.sources import SourceTables
from tests.conftest import table_dir


def shuffled(tables, names, partitions, seed):
    return {n: tables[n].repartition(partitions, F.rand(seed)) for n in names}


def multiset(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_is_partitioning_independent(spark, folder):
    tables = SourceTables(spark, table_dir(folder))
    reads = sorted({t for n in ex.MART_EXTRACTS for t in ex.EXTRACTS[n].reads})
    plain = build_account_mart(ex.build_extracts(tables, RunParams(), ex.MART_EXTRACTS))
    mixed = build_account_mart(ex.build_extracts(shuffled(tables, reads, 5, 11), RunParams(),
                                                 ex.MART_EXTRACTS))
    assert multiset(plain) == multiset(mixed)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_keys_are_partitioning_independent(spark, folder):
    tables = SourceTables(spark, table_dir(folder))
    reads = ["customer_profiles", "registrations", "phones"]
    params = RunParams(start_key=500)
    plain = build_customer_feed(ex.build_extracts(tables, params, ex.FEED_EXTRACTS), params)
    mixed = build_customer_feed(ex.build_extracts(shuffled(tables, reads, 3, 5), params,
                                                  ex.FEED_EXTRACTS), params)
    first, second = multiset(plain), multiset(mixed)
    assert first == second
    keys = sorted(r[0] for r in first.elements())
    assert keys == list(range(500, 500 + len(keys)))
