"""Token counts of a document's sections from one encoding of the whole document.

Encoding sections one by one gives other tokens than the training run sees,
since tokens reach across section ends. Here the whole text is encoded once;
the byte spans of its tokens are then joined with the spans of its sections.

Both kinds of span cover the text without gaps, so the interval join is a merge
of their ends: it yields fragments that lie in one token and one section each.
A token that crosses a section end goes wholly to the section that holds most
of its bytes, the earliest of equal ones (rule ``largest``), or to the section
in which it starts (rule ``start``). Counts therefore add up to the document's.

Sections are lines, each with its line end. A null or empty text is one section
without tokens. Repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.llm.arrays import bound_batches
from txnrisk.llm.byte_bpe import encode_texts, token_lengths

RULES = ("largest", "start")


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str = "largest") -> np.ndarray:
    """Tokens of each section; both arrays hold ascending ends over the same bytes."""
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    counts = np.zeros(len(section_ends), np.int64)
    if not len(token_ends):
        return counts
    cuts = np.union1d(token_ends, section_ends[section_ends > 0])
    starts = np.concatenate(([0], cuts[:-1]))
    token = np.searchsorted(token_ends, starts, side="right")
    section = np.searchsorted(section_ends, starts, side="right")
    if len(cuts) > len(token_ends):
        size = cuts - starts if rule == "largest" else np.zeros(len(cuts), np.int64)
        order = np.lexsort((section, -size, token))
        best = order[np.concatenate(([True], token[order][1:] != token[order][:-1]))]
        section = section[best]
    return counts + np.bincount(section, minlength=len(counts))


def line_ends(text: bytes) -> np.ndarray:
    """Ends of the lines of ``text``, line feeds included."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if len(ends) and ends[-1] == len(text) else np.append(ends, len(text))


def count_by_line(docs: DataFrame, ranks: bytes, rule: str = "largest") -> DataFrame:
    """``doc_id``, ``section`` (from 0), ``n_bytes`` and ``n_tokens`` of every line."""
    bound_batches(docs.sparkSession)
    source = docs.select("doc_id", docs["text"].cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            parts = []
            for text, ids in zip(texts, encode_texts(texts, ranks)):
                ends = line_ends((text or "").encode())
                parts.append((ends, attribute(np.cumsum(token_lengths(ids, ranks)), ends, rule)))
            if not parts:
                continue
            lines = np.array([len(ends) for ends, _ in parts])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(parts)), lines))),
                pa.array(np.concatenate([np.arange(n) for n in lines])),
                pa.array(np.concatenate([np.diff(ends, prepend=0) for ends, _ in parts])),
                pa.array(np.concatenate([counts for _, counts in parts])),
            ], names=["doc_id", "section", "n_bytes", "n_tokens"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, section long, n_bytes long, n_tokens long")
