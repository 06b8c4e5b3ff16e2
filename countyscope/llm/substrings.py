"""Remove substrings that an earlier document already holds.

A byte goes if a string of ``LENGTH`` bytes around it also occurs in a document with a
smaller doc_id. Strings are compared by hashes of growing length: those whose short string is
unique drop out, and only the rest are compared by longer ones. Positions are never sorted
across the corpus. Groups compare strings by 96 bits, so with n strings a false match is
expected about n²/2⁹⁷ times: less than once in 100 TB.

Documents are grouped by ranges of doc_id, so "earlier" between groups is a comparison of group
numbers. Each group asks three questions in turn, each with one hash per distinct item, and
gets two bits an item back:

1. which ``GRAM``-byte strings, the smallest of each stretch of text, do other groups hold?
2. which whole stretches around those does an earlier group hold, and which differ elsewhere?
3. which single strings in the differing stretches does an earlier group hold?

The texts themselves move once. Ranges of hashes, sized by the corpus, collect the questions;
an item counts once a group, so frequent strings do not swell a range. A group deals its hashes
to a bounded number of ranges. Where the corpus needs more, bundles of groups deal each range
out again, so the number of rows grows with the text and not with its square.

Texts are UTF-8 bytes; NULL counts as empty. Rows with equal doc_id never remove each
other, and rows without a doc_id neither lose bytes nor cost others any.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.session import materialize

LENGTH, GRAM = 50, 24
# Text of one group, and text whose hashes meet in one range. A task works on one of either.
GROUP_BYTES, RANGE_BYTES = 4 << 20, 16 << 20
# A group, or a bundle of groups, deals its hashes to at most 2 to the power of this many ranges.
DEAL_BITS = 12
BLOCK = 1 << 15
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
QUESTION = "range int, group int, keys binary, checks binary"
ANSWER = "step int, range int, group int, earlier binary, varied binary"
# What is compared beside the 64-bit key in each step: nothing, a stretch's hash, part of a string's gram.
CHECKS = {1: None, 2: np.uint64, 3: np.uint32}


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _A
    return x ^ (x >> np.uint64(29))


def _hashes(text: bytes, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position, worked out in blocks that fit the processor's cache."""
    found = np.empty(len(text) - length + 1, np.uint64)
    for start in range(0, len(found), BLOCK):
        part = text[start:start + BLOCK + length - 1]
        words = _mixed(np.ndarray(len(part) - 7, "<u8", part, strides=(1,)))
        count = len(part) - length + 1
        total, factor = words[:count].copy(), int(_B)
        for at in [*range(8, length - 7, 8), *([length - 8] if length % 8 else [])]:
            total += words[at:at + count] * np.uint64(factor)
            factor = factor * int(_B) % 2**64  # odd, as a product of odd numbers
        found[start:start + count] = _mixed(total)
    return found


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _window_minimum(values: np.ndarray, wanted: int) -> np.ndarray:
    width = 1
    while width < wanted:
        step = min(width, wanted - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


class _Group:
    """The strings of a group of documents, in stretches that share their smallest gram."""

    def __init__(self, table: pa.Table, bits: int):
        self.bits = bits
        ids, missing = table.column("doc_id").fill_null(0).to_numpy(), table.column("doc_id").is_null().to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = table.column("text").to_pylist()
        self.texts = [texts[i] or b"" for i in order]
        self.ids = table.column("doc_id").take(pa.array(order))
        self.size = np.array([len(t) for t in self.texts], np.int64)
        self.offset = np.cumsum(self.size) - self.size
        _, same = np.unique(ids[order], return_inverse=True)
        count = np.where(missing[order], 0, np.maximum(self.size - LENGTH + 1, 0))
        self.at = np.arange(count.sum()) + np.repeat(self.offset - np.cumsum(count) + count, count)
        self.doc = np.repeat(same, count)
        if not len(self.at):
            self.gram, self.length = np.empty(0, np.uint64), np.empty(0, np.int64)
            return
        least = _window_minimum(_hashes(b"".join(self.texts), GRAM), LENGTH - GRAM + 1)[self.at]
        first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (np.diff(self.at) != 1)])
        self.gram = _mixed(least[first])  # the smallest hashes are small: mixed again, they fill all ranges evenly
        self.length = np.diff(np.r_[first, len(self.at)])

    @cached_property
    def string(self) -> np.ndarray:
        return _hashes(b"".join(self.texts), LENGTH)[self.at] if len(self.at) else np.empty(0, np.uint64)

    @cached_property
    def stretch(self) -> np.ndarray:
        first = np.cumsum(self.length) - self.length
        return _mixed(np.add.reduceat(self.string, first) + self.gram) if len(first) else np.empty(0, np.uint64)

    def _cuts(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(keys >> np.uint64(64 - self.bits), np.arange((1 << self.bits) + 1))

    def _answered(self, keys: np.ndarray, answers: list[dict], step: int) -> tuple[np.ndarray, np.ndarray]:
        earlier, varied = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
        cuts = self._cuts(keys)
        for answer in answers:
            if answer["step"] == step:
                start, end = cuts[answer["range"]:answer["range"] + 2]
                for into, name in ((earlier, "earlier"), (varied, "varied")):
                    into[start:end] = np.unpackbits(np.frombuffer(answer[name], np.uint8), count=end - start)
        return earlier, varied

    def question(self, answers: list[dict], step: int) -> tuple[np.ndarray, np.ndarray | None]:
        """Sorted keys to ask about in a step, and what is compared beside each."""
        if step == 1:
            return _distinct(self.gram), None
        if step == 2:
            grams, _ = self.question(answers, 1)
            shared = _among(self.gram, grams[self._answered(grams, answers, 1)[1]])
            stretch, first = np.unique(self.stretch[shared], return_index=True)
            gram = self.gram[shared][first]
            order = np.argsort(gram, kind="stable")
            return gram[order], stretch[order]
        _, differing = self.stretches(answers)
        string, first = np.unique(self.string[np.repeat(differing, self.length)], return_index=True)
        return string, np.repeat(self.gram[differing], self.length[differing])[first].astype(np.uint32)

    def stretches(self, answers: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Stretches that an earlier group holds, and others that are in part elsewhere."""
        keys, stretch = self.question(answers, 2)
        earlier, varied = self._answered(keys, answers, 2)
        return _among(self.stretch, np.sort(stretch[earlier])), _among(self.stretch, np.sort(stretch[varied & ~earlier]))

    def asked(self, group: int, answers: list[dict], step: int) -> pa.Table:
        keys, checks = self.question(answers, step)
        return _questions(keys, checks, self._cuts(keys), 0, group)

    def result(self, answers: list[dict]) -> pa.Table:
        removed, differing = self.stretches(answers)
        gone = np.repeat(removed, self.length)
        strings, _ = self.question(answers, 3)
        inside = np.repeat(differing, self.length)
        gone[inside] = _among(self.string[inside], strings[self._answered(strings, answers, 3)[0]])
        # Within the group, the first document with a string keeps it.
        _, gram, count = np.unique(self.gram, return_inverse=True, return_counts=True)
        again = np.flatnonzero(np.repeat(count[gram] > 1, self.length))
        _, first, same = np.unique(self.string[again], return_index=True, return_inverse=True)
        gone[again] |= self.doc[again] > self.doc[again][first][same]
        total = int(self.size.sum())
        starts = self.at[gone]
        depth = np.bincount(starts, minlength=total + 1) - np.bincount(starts + LENGTH, minlength=total + 1)
        covered = np.cumsum(depth)[:total] > 0
        rows = []
        for doc, text, at in zip(self.ids.to_pylist(), self.texts, self.offset):
            out = covered[at:at + len(text)]
            spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum())
            kept = np.frombuffer(text, np.uint8)[~out].tobytes()
            rows.append((doc, len(text), int(out.sum()), spans, hashlib.sha256(kept).hexdigest()))
        return _table(rows, [pa.int64()] * 4 + [pa.string()], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _table(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _questions(keys: np.ndarray, checks: np.ndarray | None, cuts: np.ndarray, first_range: int, group: int) -> pa.Table:
    rows = [(first_range + r, group, keys[a:b].tobytes(), None if checks is None else checks[a:b].tobytes())
            for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
    return _table(rows, [pa.int32(), pa.int32(), pa.binary(), pa.binary()], ["range", "group", "keys", "checks"])


def _asked_keys(table: pa.Table, step: int) -> tuple[np.ndarray, np.ndarray | None, np.ndarray]:
    """All keys of some questions, what is compared beside them, and where each question but the first begins."""
    keys = table.column("keys").to_pylist()
    checks = None if CHECKS[step] is None else np.frombuffer(b"".join(table.column("checks").to_pylist()), CHECKS[step])
    return np.frombuffer(b"".join(keys), np.uint64), checks, np.cumsum([len(k) // 8 for k in keys])[:-1]


def _answer_table(step: int, ranges: list[int], groups: list[int], earlier: list[np.ndarray], varied: list[np.ndarray]) -> pa.Table:
    rows = [(step, r, g, np.packbits(e).tobytes(), np.packbits(v).tobytes()) for r, g, e, v in zip(ranges, groups, earlier, varied)]
    return _table(rows, [pa.int32()] * 3 + [pa.binary()] * 2, ["step", "range", "group", "earlier", "varied"])


def _answers(asked: DataFrame, step: int) -> DataFrame:
    """For each key: whether an earlier group asked the same, and whether others asked it or compare unlike beside it."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        key, check, starts = _asked_keys(table, step)
        order = np.argsort(key, kind="stable") if check is None else np.lexsort((check, key))
        key = key[order]
        new_key = np.r_[True, key[1:] != key[:-1]]
        new = new_key if check is None else new_key | np.r_[True, check[order][1:] != check[order][:-1]]
        number = np.cumsum(new_key) - 1
        kinds = np.bincount(number, None if check is None else new)
        earlier, varied = np.empty(len(key), bool), np.empty(len(key), bool)
        earlier[order], varied[order] = ~new, kinds[number] > 1
        return _answer_table(step, table.column("range").to_pylist(), table.column("group").to_pylist(),
                             np.split(earlier, starts), np.split(varied, starts))

    return asked.groupBy("range").applyInArrow(run, ANSWER)


def _dealt_answers(asked: DataFrame, step: int, bits: int, deal_bits: int) -> DataFrame:
    """``_answers`` over 2 to the power of ``bits`` ranges, of which the groups told ``deal_bits`` apart.

    A bundle holds as many neighbouring groups as a range has parts. It asks as one group would:
    its keys stay in the order of its groups, so the earliest still comes first.
    """
    more = bits - deal_bits
    if more <= 0:
        return _answers(asked, step)
    parts = 1 << more
    bundles = asked.withColumn("bundle", F.shiftright("group", more)).groupBy("range", "bundle")

    def by_part(table: pa.Table) -> tuple[np.ndarray, np.ndarray | None, np.ndarray, np.ndarray, np.ndarray]:
        keys, checks, starts = _asked_keys(table, step)
        part = (keys >> np.uint64(64 - bits)) & np.uint64(parts - 1)
        order = np.argsort(part, kind="stable")
        return keys, checks, starts, order, np.searchsorted(part[order], np.arange(parts + 1))

    def deal(key: tuple, table: pa.Table) -> pa.Table:
        keys, checks, _, order, cuts = by_part(table.sort_by("group"))
        return _questions(keys[order], None if checks is None else checks[order], cuts, key[0].as_py() * parts, key[1].as_py())

    def gather(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("group")
        keys, _, starts, order, cuts = by_part(table)
        found = []
        for name in ("earlier", "varied"):
            bit = np.empty(len(keys), bool)
            for r, answer in zip(answers.column("range").to_pylist(), answers.column(name).to_pylist()):
                inside = order[slice(*cuts[r % parts:r % parts + 2])]
                bit[inside] = np.unpackbits(np.frombuffer(answer, np.uint8), count=len(inside))
            found.append(np.split(bit, starts))
        return _answer_table(step, table.column("range").to_pylist(), table.column("group").to_pylist(), *found)

    answers = _answers(bundles.applyInArrow(deal, QUESTION), step).withColumn("whole", F.shiftright("range", more))
    return bundles.cogroup(answers.groupBy("whole", "group")).applyInArrow(gather, ANSWER)


def _group_limits(documents: DataFrame, group_bytes: int) -> tuple[int, np.ndarray]:
    """Bytes of all texts, and the first doc_id of each group but the first, in order.

    A group is what begins within the same ``group_bytes`` when the texts lie end to end by
    doc_id. The driver receives 8 bytes for each group.
    """
    sizes = documents.groupBy("doc_id").agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size"))
    sizes = materialize(sizes.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("bytes"))
    before = parts.select("part", (F.sum("bytes").over(Window.orderBy("part")) - F.col("bytes")).alias("before"))
    begin = F.col("before") + F.sum("size").over(Window.partitionBy("part").orderBy("doc_id")) - F.col("size")
    firsts = (sizes.join(F.broadcast(before), "part").select("doc_id", F.floor(begin / group_bytes).alias("group"))
              .groupBy("group").agg(F.min("doc_id").alias("first")).where(F.col("first").isNotNull()))
    limits = np.sort(firsts.toArrow().column("first").to_numpy())
    return parts.agg(F.sum("bytes")).first()[0] or 0, limits[1:]


def remove_repeated_substrings(documents: DataFrame, group_bytes: int = GROUP_BYTES, range_bytes: int = RANGE_BYTES,
                               deal_bits: int = DEAL_BITS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``documents``.

    ``group_bytes`` of text are worked on at a time; a longer text, or one doc_id's rows, stay together.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    total, limits = _group_limits(documents, group_bytes)
    range_bits = max(1, int(total // range_bytes).bit_length())
    bits = min(range_bits, deal_bits)
    shared = documents.sparkSession.sparkContext.broadcast(limits)

    @F.pandas_udf("int")
    def group_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(shared.value, ids.to_numpy(), side="right"))

    spread = F.pmod(F.xxhash64("text"), F.lit(len(limits) + 1)).cast("int")
    grouped = (documents.withColumn("group", F.when(F.col("doc_id").isNull(), spread).otherwise(group_of(F.coalesce("doc_id", F.lit(0)))))
               .groupBy("group"))

    def ask(step: int):
        return lambda key, texts, answers: _Group(texts, bits).asked(key[0].as_py(), answers.to_pylist(), step)

    first = grouped.applyInArrow(lambda key, texts: _Group(texts, bits).asked(key[0].as_py(), [], 1), QUESTION)
    answers = _dealt_answers(first, 1, range_bits, bits)
    for step in (2, 3):
        asked = grouped.cogroup(answers.groupBy("group")).applyInArrow(ask(step), QUESTION)
        answers = answers.unionByName(_dealt_answers(asked, step, range_bits, bits))
    return grouped.cogroup(answers.groupBy("group")).applyInArrow(
        lambda texts, found: _Group(texts, bits).result(found.to_pylist()), RESULT)
