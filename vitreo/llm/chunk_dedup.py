"""Removal of passages that several documents share, by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitreo.llm.chunks import chunk_places
from vitreo.llm.tasks import map_batches


def joined_runs(parts: list[dict], shortest: int) -> list[dict]:
    """Neighbouring chunks joined into runs, without runs under ``shortest`` bytes."""
    runs: list[dict] = []
    for part in sorted(parts, key=lambda p: p["start"]):
        if runs and runs[-1]["end"] == part["start"]:
            runs[-1]["end"] = part["end"]
        else:
            runs.append({"start": part["start"], "end": part["end"]})
    return [run for run in runs if run["end"] - run["start"] >= shortest]


def shared_chunks(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bits: int = 4,
                  least: int = 16, most: int = 1024, shortest: int = 100) -> DataFrame:
    """``(id_column, text, spans)``: each text with the byte runs that a smaller id already holds.

    Texts are cut where a rolling hash says so, into chunks of ``least`` to ``most`` bytes,
    so an insertion changes the chunks around it only. Short chunks fall into step soon after a
    passage begins, so that one of ``shortest`` bytes remains of passages of 50 words. A chunk is a repeat if a document
    with a smaller id has one with the same digest; runs of repeats under ``shortest`` bytes are
    common phrases and stay. In a passage that repeats one word or phrase many times the cuts
    may fall differently in each document, and it stays too. Chunks repeated within one document stay too. A NULL text
    counts as empty. Rows with a NULL id come back without spans.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    places = chunk_places(texts, kind, bits, least, most)
    first = (places.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
             .where("first < last").drop("last"))
    repeats = (places.join(first, "digest").where("id > first").groupBy("id")
               .agg(F.collect_list(F.struct("start", "end")).alias("parts")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [joined_runs(parts.as_py() or [], shortest) for parts in batch.column(2)]
            pair = pa.struct([("start", pa.int32()), ("end", pa.int32())])
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(spans, pa.list_(pair))],
                                  [id_column, "text", "spans"])

    return map_batches(texts.join(repeats, "id", "left").select("id", "text", "parts"), merge,
                       f"`{id_column}` {kind}, text string, spans array<struct<start:int,end:int>>")
