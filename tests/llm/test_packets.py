import numpy as np
import pyarrow as pa

from cloakroom.llm.packets import PacketShuffler


def test_multi_hop_shuffle_colocates_keys_in_balanced_groups(spark):
    record_dtype = np.dtype([("key", "u8")])
    shuffler = PacketShuffler.for_groups(record_dtype, groups=25, max_fan_out=3)
    assert (shuffler.fan_out, shuffler.hops) == (3, 3)

    grouped = shuffler.group(
        spark.range(27_000, numPartitions=5),
        lambda batch: [(batch["id"].to_numpy() % 54).view(record_dtype)],
        lambda records: records["key"],
    )
    group_counts_df = shuffler.reduce(
        grouped,
        lambda records: pa.table(
            {"records": [len(records)], "keys": [len(np.unique(records))]}
        ),
        "records bigint, keys bigint",
    )
    assert [tuple(row) for row in group_counts_df.collect()] == [(1000, 2)] * 27
