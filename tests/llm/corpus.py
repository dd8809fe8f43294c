"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "words",
        "notices",
        "block",
        "position",
        "ids",
        "start",
        "node",
        "root",
        "size",
        "digest",
        "kept",
        "choice",
    ),
    *(
        "row",
        "id",
        "hash",
        "text_hash",
        "key",
        "held_out",
        "toxic",
        "score",
        "terms",
        "host",
        "token",
        "target",
    ),
    *(
        "verdict",
        "payload",
        "n",
        "cell",
        "links",
        "component_id",
        "shard",
        "slot",
        "row_number",
        "item_id",
    ),
)


def table(spark, schema, rows, partitions=3):
    """Build a DataFrame with an extra column for each conflicting name. Omitted trailing values become null."""
    records = [
        dict(zip(schema.names, row)) | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "extra")
        for row in rows
    ]
    extra_fields = [pa.field(name, pa.string()) for name in CONFLICTING_COLUMN_NAMES]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema([*schema, *extra_fields]))
    ).repartition(partitions)


def documents(spark, rows, partitions=3):
    return table(spark, DOCUMENT_SCHEMA, rows, partitions)


def words(count, seed):
    """Generate random words that almost never repeat."""
    rng = Random(seed)
    return [f"w{rng.randrange(10**rng.randint(5, 20))}" for _ in range(count)]


def make_text(count, seed):
    return " ".join(words(count, seed))


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)


def reference_component_ids(ids, edges):
    """Return the smallest non-null id in each row's connected component. Edges are pairs of row indices."""
    components = [{index} for index in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return [
        min((ids[index] for index in component if ids[index] is not None), default=None)
        for component in components
    ]
