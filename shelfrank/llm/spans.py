"""Find and replace text spans with Spark SQL expressions, in time roughly linear in the text length.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.llm.expressions import let, extract_matches, running_totals

_CHUNK_CHARS = 512


def find_spans(text: Column, pattern: str) -> Column:
    """Return the non-empty matches of ``pattern`` as an array of (start, end, value) structs."""

    def with_offsets(matches: Column, gaps: Column) -> Column:
        def make_span(end: Column, index: Column) -> Column:
            start = end - F.length(matches[index])
            fields = {"start": start, "end": end, "value": matches[index]}
            return F.struct(*(value.alias(name) for name, value in fields.items()))

        segment_lengths = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return F.transform(running_totals(segment_lengths), make_span)

    def build_spans(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: with_offsets(matches, gaps))
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(extract_matches(text, pattern), build_spans)


def replace_spans(text: Column, spans: Column) -> Column:
    """Apply (start, end, replacement) spans to ``text``. The spans must be sorted by start.

    Overlapping or adjacent spans are merged and use the first span's replacement.
    """

    def apply_replacements(chunks: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, the uncovered text is exactly the gaps from each end to the next start.
        def build_segment(span: Column, index: Column) -> Column:
            gap_start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            starts_new_span = (index == 0) | (span.start > gap_start)
            return F.when(
                starts_new_span,
                F.concat(
                    _chunked_substring(chunks, gap_start, span.start), span.replacement
                ),
            )

        suffix = _chunked_substring(chunks, F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    chunked = extract_matches(text, f"(?s).{{1,{_CHUNK_CHARS}}}+")
    rewritten = let(
        chunked,
        lambda chunks: let(
            F.sort_array(spans.end), lambda ends: apply_replacements(chunks, ends)
        ),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def _chunked_substring(chunks: Column, start: Column, end: Column) -> Column:
    """Extract a substring from fixed-size chunks. ``substring`` on the full text would scan from its start."""
    first_chunk, last_chunk = (
        F.floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
    )
    return F.substring(
        F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        ),
        start % _CHUNK_CHARS + 1,
        end - start,
    )
