import pyarrow as pa

from basketlake.llm.corpus import read_table


def test_arrow_uses_system_allocator_in_python_workers(spark, small):
    def get_allocator_name(batches):
        for _ in batches:
            yield pa.record_batch({"name": [pa.default_memory_pool().backend_name]})

    allocators_df = (
        read_table(spark, small, "documents")
        .select("doc_id")
        .mapInArrow(get_allocator_name, "name string")
    )
    assert {row.name for row in allocators_df.collect()} == {"system"}
