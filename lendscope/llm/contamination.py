"""Documents that hold benchmark items, with up to a given share of edits.

An item with at most ``k`` edits, cut into ``k + 1`` pieces, has at least one piece unchanged. So all
pieces are looked up in the texts at once, and only around their hits is the edit distance measured.
Case and the kind and length of white space count for nothing, on either side.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.words import map_texts

#: Edits allowed for each character of an item.
EDIT_SHARE = 0.05
#: Characters of the items that are searched for in one pass; more items take more passes.
PASS_CHARACTERS = 2_000_000


def folded(text: str | None) -> str:
    """``text`` without differences of case and with single spaces for white space; null counts as empty."""
    return " ".join((text or "").casefold().split())


def edit_budget(item: str, share: float) -> int:
    return int(len(item) * share)


def least_distance(item: str, masks: dict[str, int], text: str) -> int:
    """Fewest edits between ``item`` and any part of ``text``, a column of the table at a time in one number."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    more, less, score, best = full, 0, size, size
    for character in text:
        equal = masks.get(character, 0)
        vertical = equal | less
        horizontal = (((equal & more) + more) ^ more) | equal
        up, down = less | (~(horizontal | more) & full), more & horizontal
        score += bool(up & top) - bool(down & top)
        best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | (~(vertical | up) & full), up & vertical
    return best


class ItemSearch:
    """Finds items with at most their budget of edits in texts."""

    def __init__(self, items: tuple[tuple[int, str], ...], share: float):
        self.items, self.masks = items, {}
        self.budgets = [edit_budget(item, share) for _, item in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, ((_, item), budget) in enumerate(zip(items, self.budgets, strict=True)):
            cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(item[start:end], []).append((n, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def _masks(self, n: int) -> dict[str, int]:
        if n not in self.masks:
            masks: dict[str, int] = {}
            for k, character in enumerate(self.items[n][1]):
                masks[character] = masks.get(character, 0) | 1 << k
            self.masks[n] = masks
        return self.masks[n]

    def find(self, text: str) -> dict[int, int]:
        """Numbers of the items in ``text`` and their fewest edits."""
        found: dict[int, int] = {}
        looked: set[tuple[int, int]] = set()
        for last, places in self.pieces.iter(text):
            for n, end in places:
                start, budget = last + 1 - end, self.budgets[n]
                item, place = self.items[n][1], start // (budget + 1)
                if found.get(n) == 0:
                    continue
                if start >= 0 and text.startswith(item, start):
                    found[n] = 0
                    continue
                if (n, place) in looked:
                    continue
                looked.add((n, place))
                # One look serves all hits that put the item's start in the same place.
                low = place * (budget + 1) - budget
                part = text[max(0, low):max(0, low + len(item) + 4 * budget)]
                distance = least_distance(item, self._masks(n), part)
                if distance <= budget:
                    found[n] = min(distance, found.get(n, distance))
        return found


@lru_cache(maxsize=2)
def _search(items: tuple[tuple[int, str], ...], share: float) -> ItemSearch:
    return ItemSearch(items, share)


def find_items(df: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id", item_key: str = "item_id",
               item_text: str = "text", edit_share: float = EDIT_SHARE) -> DataFrame:
    """``key``, ``item_key`` and ``edits`` for every item found in a row's text.

    An item is found if some part of the text differs from it by at most ``edit_share`` of its characters,
    both without regard to case and to runs of white space.
    Items go to the executors in groups of ``PASS_CHARACTERS`` characters, with one pass over ``df`` for
    each group. Null and empty texts and items match nothing; repeated rows are reported as often as they
    come, repeated items once.
    """
    item_kind = items.schema[item_key].dataType.simpleString()
    wanted = map_texts(items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")), "text", f"item {item_kind}, text string",
                       lambda batch: {"item": batch.column(0), "text": [folded(x.as_py()) for x in batch.column(1)]})
    wanted = wanted.where("text != ''").distinct()
    characters = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = 1 + characters // PASS_CHARACTERS
    schema = f"key {df.schema[key].dataType.simpleString()}, item {item_kind}, edits int"
    texts = df.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def one_pass(group: int) -> DataFrame:
        own = wanted.where(F.pmod(F.xxhash64("text"), F.lit(groups)) == group)
        sent = df.sparkSession.sparkContext.broadcast(tuple(sorted(map(tuple, own.collect()), key=lambda r: (r[1], str(r[0])))))

        def work(batch: pa.RecordBatch) -> dict:
            search, rows, numbers, edits = _search(sent.value, edit_share), [], [], []
            for row, value in enumerate(batch.column(1)):
                for n, distance in (search.find(folded(value.as_py())) if search.items else {}).items():
                    rows.append(row)
                    numbers.append(search.items[n][0])
                    edits.append(distance)
            return {"key": batch.column(0).take(pa.array(rows, pa.int64())), "item": numbers, "edits": edits}

        return map_texts(texts, "text", schema, work)

    return reduce(DataFrame.unionByName, map(one_pass, range(groups))).select(
        F.col("key").alias(key), F.col("item").alias(item_key), "edits")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
