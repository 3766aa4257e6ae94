import random
import zlib
from collections import Counter
from itertools import batched, groupby
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, lit, xxhash64

from roadband.llm import queries
from roadband.llm.sharding import (
    assign_shards,
    find_corrupt_shards,
    build_shard_manifest,
    write_shards,
)
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import assert_extra_columns_unchanged, table

SCHEMA = "doc_id bigint, text string, Shard string, offset string, partition string"


def brute_force_shards(
    sorted_docs: list[tuple], num_shards: int, group_copies: bool = False
) -> list[tuple]:
    def byte_size(text: str | None) -> int:
        return len((text or "").encode()) + 1

    sizes = [byte_size(text) for _, text in sorted_docs]
    total_bytes = sum(sizes)
    max_group_bytes = max(*sizes, 0.05 * sum(sizes) / num_shards) * group_copies
    offset, next_slot, assignments = 0, Counter(), []
    for text, group in groupby(sorted_docs, itemgetter(1)):
        duplicates = list(group)
        for batch in batched(
            duplicates,
            (
                len(duplicates)
                if len(duplicates) * byte_size(text) <= max_group_bytes
                else 1
            ),
        ):
            shard = (
                (2 * offset + len(batch) * byte_size(text))
                * num_shards
                // (2 * total_bytes)
            )
            assignments += [
                (doc_id, byte_size(text), shard, slot)
                for slot, (doc_id, _) in enumerate(batch, next_slot[shard])
            ]
            next_slot[shard] += len(batch)
            offset += len(batch) * byte_size(text)
    return assignments


def collect_in_hash_order(docs: DataFrame) -> list[tuple]:
    return docs.select("doc_id", "text").orderBy(xxhash64("text"), "doc_id").collect()


@pytest.mark.parametrize(("shards", "partition_bytes"), [(3, 1 << 30), (40, 9000)])
def test_shards_match_brute_force_for_any_partitioning(
    spark, written_plans, tmp_path, shards, partition_bytes
):
    rng = random.Random(24)
    docs = [
        (3 * n, rng.choice([None, "", "copy", "é😀" * rng.randrange(200)]))
        for n in range(-50, 500)
    ]
    docs += [(2000, "long " * 20_000), *[(2001, "repeated")] * 200, (None, "last")]
    shuffled = table(spark, rng.sample(docs, len(docs)), SCHEMA)

    assigned = assign_shards(shuffled, shards, partition_bytes=partition_bytes)
    written = write_shards(assigned, f"{tmp_path}/shards")
    assert_rows_equal(
        written.select("doc_id", "size", "shard", "slot"),
        brute_force_shards(docs, shards),
    )
    assert_rows_equal(written.select("doc_id", "text"), docs)
    assert_extra_columns_unchanged(written)
    assert not any(
        node in plan
        for plan in written_plans
        for node in ("Python", "InArrow", "NestedLoop")
    )

    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))


def test_duplicates_share_a_shard_unless_it_causes_skew(spark):
    texts = (
        [f"text {n % 150}" for n in range(1200)]
        + ["a flood"] * 700
        + [None, "long " * 40]
    )
    docs = table(spark, list(enumerate(texts)))
    assigned = assign_shards(docs, 9, group_copies=True).cache()
    assert_rows_equal(
        assigned.select("doc_id", "size", "shard", "slot"),
        brute_force_shards(collect_in_hash_order(docs), 9, True),
    )
    shards_per_text = assigned.groupBy("text").agg(
        count_distinct("shard").alias("shards")
    )
    assert rows(shards_per_text.where("shards > 1").select("text")) == [("a flood",)]


def test_manifest_detects_corrupt_shards(spark):
    def make_shards(texts_by_shard: dict[int, list]) -> DataFrame:
        records = [
            (shard, slot, text)
            for shard, texts in texts_by_shard.items()
            for slot, text in enumerate(texts)
        ]
        return spark.createDataFrame(
            records, "shard int, slot bigint, text string"
        ).withColumn("rows", lit("extra"))

    sent = dict.fromkeys(range(6), ["ab", "é", None])
    manifest = build_shard_manifest(make_shards(sent))
    assert_rows_equal(manifest.drop("checksum"), [(shard, 3, 7) for shard in range(6)])
    assert (
        rows(find_corrupt_shards(make_shards(sent).repartition(5), manifest))
        == rows(build_shard_manifest(make_shards({})))
        == []
    )

    # Simulated corruption in shards 1-6: reordered, null replaced by "", truncated, modified, missing and unlisted.
    received = {
        0: sent[0],
        1: ["é", "ab", None],
        2: ["ab", "é", ""],
        3: ["ab", "é"],
        4: ["ac", "é", None],
        6: ["x"],
    }
    expected = [
        *((shard, "changed") for shard in range(1, 5)),
        (5, "missing"),
        (6, "unlisted"),
    ]
    assert_rows_equal(
        find_corrupt_shards(make_shards(received), manifest).select("shard", "problem"),
        expected,
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        rows(write_shards(assign_shards(table(spark, []), 4), f"{tmp_path}/shards"))
        == []
    )
    with pytest.raises(ValueError):
        assign_shards(table(spark, []), 0)


def test_sharded_documents_round_trip(spark, typical_dir):
    docs = collect_in_hash_order(queries.read_table(spark, typical_dir, "documents"))
    expected = [
        (doc_id, size, zlib.crc32(text.encode()), "bytes", shard, slot, None)
        for (doc_id, size, shard, slot), (_, text) in zip(
            brute_force_shards(docs, 8, group_copies=True), docs
        )
    ]
    assert_rows_equal(queries.document_shards(spark, typical_dir), expected)
