"""Tests for salting skewed keys and for finding connected components across edge partitions."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import count, spark_partition_id

from tallydesk.llm import shuffles
from tallydesk.llm.components import find_components
from tallydesk.llm.parcels import (
    apply_by_address,
    map_messages,
    message_schema,
    pack_messages,
    unpack,
)
from tallydesk.session import create_literal_df, session_settings
from tests.compare import assert_same_rows
from tests.llm.corpus_data import get_executed_plan

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def test_skewed_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2990, 7, id) AS key")
    lookup_df = spark.range(8).selectExpr("id AS key", "id * 2 AS value")
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        aggregated_df = shuffles.with_group_aggregates(
            skewed_df, ["key"], ["id"], "value > 1", value=count("*")
        )
        for joined_df, expected_value in (
            (aggregated_df, 2990),
            (shuffles.salted_join(skewed_df, lookup_df, "key", ["id"]), 14),
        ):
            rows = joined_df.select("id", "value", spark_partition_id()).collect()
            assert sorted(row[:2] for row in rows) == [
                (row_id, expected_value) for row_id in range(2990)
            ]
            assert len({row[2] for row in rows}) > 1


def test_keys_are_broadcast_only_up_to_threshold(spark, monkeypatch):
    monkeypatch.setattr(shuffles, "BROADCAST_KEYS", 3)
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        for num_keys in (3, 4):
            filtered_df = shuffles.filter_by_keys(
                spark.range(10), spark.range(num_keys)
            )
            assert filtered_df.count() == num_keys
            assert ("Broadcast" in get_executed_plan(filtered_df)) == (num_keys == 3)


def test_messages_arrive_in_sender_order_after_one_balanced_shuffle(spark):
    def send(address: int, _) -> pa.Table:
        return pack_messages(
            np.arange(32) % 16, address, values=np.arange(32) + 100 * address
        )

    def receive(address: int, mail: pa.Table) -> pa.Table:
        return pa.table({"address": [address], "values": [unpack(mail, "values")]})

    sent_df = map_messages(
        send, message_schema("values"), spark.range(2, -1, -1).toDF("address")
    )
    received_df = apply_by_address(
        receive, "address long, values array<long>", mail=sent_df
    )
    assert get_executed_plan(received_df).count("Exchange") == 1
    rows = sorted(received_df.select("*", spark_partition_id()).collect())
    assert [row[:2] for row in rows] == [
        (address, [address + offset for offset in (0, 16, 100, 116, 200, 216)])
        for address in range(16)
    ]
    assert sorted(row[2] for row in rows) == sorted([*range(8)] * 2)


def test_chain_spanning_partitions_forms_one_component(spark):
    chain = random.Random(1).sample(range(-5, 55), 60)
    edges_df = create_literal_df(
        spark,
        [*zip(chain, chain[1:], strict=False), (101, 100), (7, 7)],
        "doc_id long, other long",
    )
    components_df = find_components(
        shuffles.materialize_and_release_shuffles(edges_df.repartition(3)),
        links_per_task=20,
    )
    assert_same_rows(
        components_df, [(101, 100), *((node, -5) for node in range(-4, 55))]
    )
