from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq

from spinney.llm.packed import BATCH_BYTES, WIDE_ROW_SETTINGS, Packed, small_batches


def test_wide_blocks_are_written_in_small_row_groups(spark):
    def make_megabyte_block(chunk):
        return {"noise": np.random.default_rng(chunk["id"][0].as_py()).random(1 << 17)}

    texts_df = spark.range(40, numPartitions=1).selectExpr("id", "binary('x') AS text")
    with small_batches(spark):
        packed = Packed.of(texts_df, make_megabyte_block, chunk_bytes=1)
    (metadata,) = (
        pq.read_metadata(urlparse(uri).path) for uri in packed.blocks.inputFiles()
    )
    sizes = [
        metadata.row_group(i).total_byte_size for i in range(metadata.num_row_groups)
    ]
    assert metadata.num_rows == 40 and max(sizes) <= 2 * BATCH_BYTES
    assert all(spark.conf.get(name, None) is None for name in WIDE_ROW_SETTINGS)
