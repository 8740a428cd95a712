"""Column functions for HTML and URLs.

Only three things need Python: tolerant HTML scanning, character-reference
decoding and relative-URL resolution. They run as Arrow UDFs over
whole partitions. Everything after resolution (the scheme filter and
URL normalization) is built-in Spark expressions, so it stays in the JVM.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

import arachne
from arachne.functions import html as _html
from arachne.functions import urls as _urls

# Ship the package's worker code with each task, so executors need not have
# it installed and the driver may run from any folder.
cloudpickle.register_pickle_by_value(sys.modules[arachne.__name__])

_STRINGS = ArrayType(StringType())
_TEXT_AND_URLS = StructType([
    StructField("text", StringType()),
    StructField("abs_urls", _STRINGS),
])


#: Page bodies that a Python worker turns into objects at once.
_SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about _SLICE_BYTES."""
    step = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def by_row(function: Callable, returned: DataType):
    """An Arrow UDF that calls ``function`` with the values of each row.

    Spark sends many pages at once. Only a slice of them is unpacked at a time
    and its results go back before the next, so that a worker's memory doesn't
    grow with the pages it is sent."""
    arrow_type = to_arrow_type(returned)

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for arrays in batches:
            arrays = arrays if isinstance(arrays, tuple) else (arrays,)
            batch = pa.RecordBatch.from_arrays(list(arrays), [str(i) for i in range(len(arrays))])
            for part in slices(batch):
                yield pa.array([function(*row) for row in zip(*(c.to_pylist() for c in part.columns))], arrow_type)

    return arrow_udf(run, returned)


def _text_and_abs_urls(base: str, html: str | None) -> dict:
    text, hrefs = _html.text_and_hrefs(html)
    return {"text": text, "abs_urls": _urls.resolve_all(base, hrefs)}


def _link_texts(base: str, html: str | None) -> dict:
    hrefs, texts = _html.anchor_texts(html)
    return {"abs_urls": _urls.resolve_all(base, hrefs), "texts": texts}


# Scanning is deterministic, but declaring the UDFs otherwise stops the
# optimizer from inlining one scan into several consumers, which would run
# the Python pass once per consumer.

#: Visible text of each HTML body (null stays null).
visible_text = by_row(_html.visible_text, StringType()).asNondeterministic()

#: Decoded href of every anchor of each HTML body, in document order.
anchor_hrefs = by_row(_html.anchor_hrefs, _STRINGS).asNondeterministic()

#: Each href resolved against its page's URL; null where unparsable.
resolve_hrefs = by_row(_urls.resolve_all, _STRINGS).asNondeterministic()

#: One scan per page: its visible text and its resolved anchor URLs.
text_and_abs_urls = by_row(_text_and_abs_urls, _TEXT_AND_URLS).asNondeterministic()

#: The resolved anchor URLs of each page (null stays null).
abs_urls = by_row(lambda base, html: _urls.resolve_all(base, _html.anchor_hrefs(html)), _STRINGS).asNondeterministic()

#: The resolved URL and the visible text of each page's anchors.
link_texts = by_row(_link_texts, StructType([
    StructField("abs_urls", _STRINGS), StructField("texts", _STRINGS)])).asNondeterministic()

#: Blocks of visible text of each HTML body (null stays null).
text_blocks = by_row(_html.text_blocks, _STRINGS).asNondeterministic()


# A resolved URL: scheme, optional authority, path and optional query.
_URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*):(//([^/?#]*))?([^?#]*)(\?([^#]*))?"


def is_web_url(url: Column) -> Column:
    """True when ``url`` is not null and its scheme is http or https."""
    return url.isNotNull() & url.rlike(r"^[Hh][Tt][Tt][Pp][Ss]?:")


def normalize_url(url: Column) -> Column:
    """The exact string a crawler queues: lower-case scheme, ``://``, the
    authority as written, the path without ``;params`` of its last segment,
    and ``?query`` only when the query is not empty; no fragment."""
    scheme = F.regexp_extract(url, _URL_PARTS, 1)
    authority = F.regexp_extract(url, _URL_PARTS, 3)
    path = F.regexp_replace(F.regexp_extract(url, _URL_PARTS, 4), r";[^/]*$", "")
    query = F.regexp_extract(url, _URL_PARTS, 6)
    return F.concat(
        F.lower(scheme),
        F.lit("://"),
        authority,
        path,
        F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
    )


def web_links(abs_urls: Column) -> Column:
    """Normalized http(s) links of an array of resolved URLs, order and
    duplicates kept."""
    return F.transform(F.filter(abs_urls, is_web_url), normalize_url)
