"""Extract values from leniently parsed HTML or XML, as an array of structs per document."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType

from gondola.functions import elements
from gondola.functions.elements import Document, TagCache, compile_selector
from gondola.schemas import TEXT, build_schema
from gondola.session import configure_small_arrow_batches

# Pickle by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(elements)

# Records use several times more memory as Python objects, so flush them to Arrow once about this many are buffered.
RECORDS_PER_BATCH = 4096


class Field(NamedTuple):
    """The value to extract after following the first match of each selector in ``path``. Null if any has no match."""

    what: str
    path: tuple[str, ...]


def text(*path: str) -> Field:
    """Extract the element's descendant text nodes, each stripped, concatenated without a separator."""
    return Field("text", path)


def sole_text(*path: str) -> Field:
    """Extract the element's unstripped text if that is its only child node, otherwise null."""
    return Field("sole_text", path)


def tag(*path: str) -> Field:
    """Extract the element's lowercase tag name."""
    return Field("tag", path)


def attribute(name: str, *path: str) -> Field:
    """Extract the attribute's decoded value, or null if it is missing."""
    return Field(f"@{name}", path)


def _make_batch_parser(
    css: str | None, within: str | None, fields: Mapping[str, Field]
) -> Callable[[pa.Array], pa.Array]:
    """Build the function that Python workers apply to each Arrow batch of documents."""
    selector = css and compile_selector(css)
    scope_selector = within and compile_selector(within)
    compiled_fields = [
        (field.what, [compile_selector(step) for step in field.path])
        for field in fields.values()
    ]
    arrow_type = pa.list_(pa.struct([(name, pa.string()) for name in fields]))

    def extract_records(page: Document) -> list[tuple]:
        scopes = page.select(0, scope_selector)[:1] if scope_selector else [0]
        matches = (
            [element for scope in scopes for element in page.select(scope, selector)]
            if selector
            else scopes
        )
        return (
            list(
                zip(
                    *[
                        page.read_each(matches, path, kind)
                        for kind, path in compiled_fields
                    ]
                )
            )
            if matches
            else []
        )

    def select_elements(documents: pa.Array) -> pa.Array:
        tag_cache = TagCache()
        chunks = []
        buffer = []
        record_count = 0
        for markup in documents:
            buffer.append(extract_records(Document(markup.as_py() or "", tag_cache)))
            record_count += len(buffer[-1])
            if record_count >= RECORDS_PER_BATCH:
                chunks.append(pa.array(buffer, arrow_type))
                buffer, record_count = [], 0
        return pa.concat_arrays([*chunks, pa.array(buffer, arrow_type)])

    return select_elements


def select(
    document: Column | str,
    css: str | None,
    within: str | None = None,
    /,
    **fields: Field,
) -> Column:
    """Return one struct of ``fields`` per element matching ``css``, in document order.

    ``within`` limits the search to the first element that it matches. Without ``css``, the document itself
    is the only match. A null document is treated as empty. Documents are sent to the Python workers in small
    Arrow batches, unless the active session sets its own batch size.
    """
    configure_small_arrow_batches(SparkSession.active())
    return arrow_udf(
        _make_batch_parser(css, within, fields),
        ArrayType(build_schema(**dict.fromkeys(fields, TEXT))),
    )(document)


def read(document: Column | str, /, **fields: Field) -> Column:
    """Return a single struct of ``fields``, with paths relative to the document root."""
    return select(document, None, **fields)[0]
