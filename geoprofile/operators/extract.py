"""Parse archived pages once and return each rule's raw matches.

The HTML walk runs in Python over Arrow batches (``mapInArrow``); it is the
only Python step.  Everything else a job does with the result is a built-in
Spark expression over the ``hits`` map.

Input columns other than ``html`` pass through unchanged, so no join is
needed to bring page metadata back.  The step is narrow: each task parses
the pages of its own input split, which scales linearly with the archive.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoprofile.functions import pagetree
from geoprofile.functions.pagetree import PageReader, fields_of, keys_of

# The page reader travels with each task by value, so executors need only
# PySpark and the standard library, not this package on their path.
cloudpickle.register_pickle_by_value(pagetree)

TEXTS_TYPE = T.ArrayType(T.StringType())
HITS_TYPE = T.MapType(T.StringType(), TEXTS_TYPE)


def _parse_batches(rules, html_col, keys, lists):
    import pyarrow as pa

    texts_type = pa.list_(pa.string())

    def column(found):
        if not keys:
            return pa.array([list(page.items()) for page in found], type=pa.map_(pa.string(), texts_type))
        types = [texts_type] * len(keys) + [pa.list_(texts_type)] * len(lists)
        arrays = [pa.array(c, type=t) for c, t in zip(fields_of(found, keys, lists), types, strict=True)]
        return pa.StructArray.from_arrays(arrays, names=[*keys, *[rule_id + ".p" for rule_id in lists]])

    def run(batches):
        read = PageReader(rules).read
        for batch in batches:
            names = batch.schema.names
            html = batch.column(names.index(html_col)).to_pylist()
            hits = column([read(h) if h else {} for h in html])
            cols = [batch.column(i) for i, n in enumerate(names) if n != html_col]
            out_names = [n for n in names if n != html_col] + ["hits"]
            yield pa.RecordBatch.from_arrays([*cols, hits], names=out_names)

    return run


#: Session setting: number of partitions over which pages are dealt before parsing.
PARSE_PARTITIONS = "spark.geoprofile.parsePartitions"


def extract_page_hits(pages: DataFrame, rules, html_col: str = "html", as_fields: bool = False) -> DataFrame:
    """Add ``hits: map<string, array<string>>`` and drop the HTML column.

    With ``as_fields``, ``hits`` is a struct with one field per key instead.  Jobs that read
    most keys are faster so, as each lookup in a map searches all of it.

    ``rules`` are ``(rule_id, shape, label, params)`` tuples.  Select the
    columns you need before calling: filters and pruning do not pass below
    the Python step.

    Pages are parsed in the splits they are read in.  One task reads a whole row
    group, so an archive kept in a few large ones has few; setting
    ``spark.geoprofile.parsePartitions`` deals its pages, with their bodies, over that many tasks.
    """
    rules = [tuple(r) for r in rules]
    partitions = pages.sparkSession.conf.get(PARSE_PARTITIONS, None)
    if partitions:
        # By a hash of the other columns: dealing by turns would sort whole pages first.
        pages = pages.repartition(int(partitions), *[c for c in pages.columns if c != html_col])
    keys = keys_of(rules) if as_fields else []
    lists = [rule_id for rule_id, shape, _, _ in rules if shape == "NOTABLE"] if as_fields else []
    hits_type = HITS_TYPE if not as_fields else T.StructType(
        [T.StructField(key, TEXTS_TYPE) for key in keys]
        + [T.StructField(rule_id + ".p", T.ArrayType(TEXTS_TYPE)) for rule_id in lists])
    out_schema = T.StructType([f for f in pages.schema.fields if f.name != html_col]
                              + [T.StructField("hits", hits_type)])
    return pages.mapInArrow(_parse_batches(rules, html_col, keys, lists), out_schema)


def hit(key: str, hits: str = "hits") -> Column:
    """All matches of one key (NULL when the rule found nothing)."""
    return F.col(hits).getItem(key)


def first_hit(key: str, hits: str = "hits") -> Column:
    """First match in document order, or NULL."""
    return F.get(F.col(hits).getItem(key), 0)
