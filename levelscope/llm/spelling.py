"""Grouping spelling variants: words that are one letter apart from a more frequent word.

Words are laid out in a trie by how often they hold each group of letters, one
group per level. One inserted letter makes one count greater by one, a replaced one
also makes another smaller, so a search through the trie with a surplus and a
deficit of one each meets every word at an edit distance of one. The words at the
leaves it reaches are then compared, first by halves, then letter by letter.

The first levels split the trie into subtrees of bounded size, and each word goes to
those subtrees that its budget reaches; the search below runs in the tasks, depth
first, for many words at a time. Each pair is found once: from the shorter word, or
from the one whose counts are smaller where they first differ.

Defined cases: null and empty texts have no words; repeated rows count each time;
an empty table gives no rows. Other columns than the ones named are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelscope.llm.storage import stored

#: What a word is made of.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: One level of the trie each, the frequent letters first; all other letters share the last level.
GROUPS = ("e", "t", "a", "o", "i", "n", "s", "r", "h", "l", "d", "u", "c", "m", "fp", "gw", "by", "vk", "jqxz")
#: Words per subtree at most, and roughly per task.
SUBTREE_WORDS = 5_000
TASK_WORDS = 8_000
#: Search states handled at a time.
BLOCK = 400_000


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in ``text``, with A to Z in lower case."""
    upper = "".join(map(chr, range(65, 91)))
    run = F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)))
    return docs.select("doc_id", run.alias("run")).select("doc_id", F.translate("run", upper, upper.lower()).alias("word"))


def count_words(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n`` of all words that are long and frequent enough."""
    counts = words.select("word").where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _counts(levels: int) -> list[Column]:
    """How often the word holds the letters of each of the first levels."""
    return [F.length("word") - F.length(F.translate("word", group, "")) for group in GROUPS[:levels]]


def _subtree_levels(words: DataFrame) -> int:
    """The least number of levels after which no subtree holds too many words."""
    for levels in range(2, len(GROUPS)):
        sizes = words.groupBy(F.length("word"), *_counts(levels)).agg(F.count("*").alias("words"))
        if (sizes.agg(F.max("words")).first()[0] or 0) <= SUBTREE_WORDS:
            return levels
    return len(GROUPS)


def _routed(words: DataFrame, levels: int) -> DataFrame:
    """Each word once per subtree that it can have a near word in, with the surplus and deficit it has left there."""

    one = np.eye(levels, dtype=int)
    # How much longer the near word is, what is left to spend, and how the counts change up to the subtree.
    targets = [(0, 1, 1, one[0] * 0), (1, 1, 0, one[0] * 0)]
    for i in range(levels):
        targets += [(0, 0, 1, one[i]), (1, 0, 0, one[i])]
        targets += [(0, 0, 0, one[i] - one[j]) for j in range(i + 1, levels)]
    constant = F.array(*[F.struct(
        F.lit(longer).alias("longer"), F.lit(surplus).alias("surplus"), F.lit(deficit).alias("deficit"),
        F.array(*map(F.lit, change.tolist())).alias("change")) for longer, surplus, deficit, change in targets])

    def route(target: Column) -> Column:
        counts = F.zip_with("counts", target["change"], lambda count, change: count + change)
        return F.struct(F.xxhash64(F.length("word") + target["longer"], counts).alias("subtree"),
                        target["surplus"].alias("surplus"), target["deficit"].alias("deficit"))

    counted = words.select("word", "n", F.array(*_counts(levels)).alias("counts"))
    return counted.select("word", "n", F.inline(F.transform(constant, route)))


def _paths(texts: list[str]) -> np.ndarray:
    """The letter counts of each word, a column per level of the trie."""
    level = np.full(256, len(GROUPS), np.int64)
    for i, group in enumerate(GROUPS):
        level[[ord(letter) for letter in group]] = i
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    rows = np.repeat(np.arange(len(texts)), np.fromiter(map(len, texts), np.int64, len(texts)))
    cells = rows * (len(GROUPS) + 1) + level[np.minimum(codes, 255)]
    return np.bincount(cells, minlength=len(texts) * (len(GROUPS) + 1)).reshape(len(texts), -1)


def _halves(texts: list[str]) -> np.ndarray:
    """Per word the hashes of its two halves, first as they are without the letter between them.

    A single edit lies in one half of the shorter word, so near words share the other half.
    """
    halves = [(w[: (len(w) - 1) // 2], w[(len(w) - 1) // 2 + 1:], w[: len(w) // 2], w[len(w) // 2:]) for w in texts]
    return np.array([list(map(hash, parts)) for parts in halves], np.int64).reshape(-1, 2, 2)


def search(subtree: np.ndarray, paths: np.ndarray, surplus: np.ndarray, deficit: np.ndarray,
           first_level: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows whose paths are within the budget of the first of them.

    Rows with both a surplus and a deficit left are the words of their own
    subtree; the others only search it.
    """
    own = np.flatnonzero((surplus == 1) & (deficit == 1))
    levels = paths.shape[1]
    own = own[np.lexsort((*paths[own].T[::-1], subtree[own]))]
    # Per level the children of all nodes, ordered by parent and count; a node is its place in that order.
    roots, node = np.unique(subtree[own], return_inverse=True)
    children = []
    for level in range(first_level, levels):
        edges, node = np.unique(node << 32 | paths[own, level], return_inverse=True)
        children.append(edges)
    starts = np.append(np.flatnonzero(np.diff(node, prepend=-1)), len(own))

    at = np.minimum(np.searchsorted(roots, subtree), len(roots) - 1) if len(roots) else np.zeros(0, np.int64)
    rows = np.flatnonzero(roots[at] == subtree) if len(roots) else at
    open_blocks = [(first_level, rows[i: i + BLOCK], at[rows[i: i + BLOCK]], surplus[rows[i: i + BLOCK]],
                    deficit[rows[i: i + BLOCK]]) for i in range(0, len(rows), BLOCK)]
    while open_blocks:
        level, rows, node, more, less = open_blocks.pop()
        if level == levels:
            sizes = starts[node + 1] - starts[node]
            places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts[node], sizes)
            left, right, unspent = np.repeat(rows, sizes), own[places], np.repeat(more, sizes)
            kept = (unspent == 0) | (left < right)  # equal paths find each other twice
            yield left[kept], right[kept]
            continue
        edges, count = children[level - first_level], paths[rows, level]
        found = []
        # The surplus is spent before the deficit.
        for change, allowed in ((0, more >= 0), (1, more == 1), (-1, (more == 0) & (less == 1) & (count > 0))):
            picked = np.flatnonzero(allowed)
            wanted = node[picked] << 32 | count[picked] + change
            child = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
            there = edges[child] == wanted
            picked, child = picked[there], child[there]
            found.append((rows[picked], child, more[picked] - (change == 1), less[picked] - (change == -1)))
        merged = [np.concatenate(parts) for parts in zip(*found, strict=True)]
        open_blocks += [(level + 1, *(part[i: i + BLOCK] for part in merged)) for i in range(0, len(merged[0]), BLOCK)]


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every two words at an edit distance of one, once per pair."""
    levels = _subtree_levels(words)
    tasks = max(1, -(-words.count() // TASK_WORDS))

    def candidates(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        subtree, surplus, deficit = (table[name].to_numpy() for name in ("subtree", "surplus", "deficit"))
        words = table["word"].chunk(0).dictionary_encode() if len(table) else pa.array([], pa.string()).dictionary_encode()
        texts, word = words.dictionary.to_pylist(), words.indices.to_numpy()
        halves, length, pairs = _halves(texts), np.fromiter(map(len, texts), np.int64, len(texts)), []
        for left, right in search(subtree, _paths(texts)[word], surplus, deficit, levels):
            a, b = word[left], word[right]
            alike = (halves[a, 1] == halves[b, (length[a] == length[b]).astype(int)]).any(axis=1)
            pairs.append((left[alike], right[alike]))
        left, right = (np.concatenate([pair[i] for pair in pairs] or [np.zeros(0, np.int64)]) for i in (0, 1))
        both = table.select(["word", "n"])
        return pa.table([*both.take(left).columns, *both.take(right).columns], ["word", "n", "near", "near_n"])

    # A fixed number of partitions, since the search takes far longer than the size of its input suggests.
    routed = _routed(words, levels).withColumn("task", F.pmod("subtree", F.lit(tasks))).repartition(tasks, "task")
    found = routed.groupBy("task").applyInArrow(
        candidates, "word string, n long, near string, near_n long")
    return found.where(F.levenshtein("word", "near", 1) == 1)


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where following the forms ends. Each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.toDF("root", "next")
        joined = stored(roots.join(further, "root", "left").select("word", "root", "next"), "root-steps")
        if joined.where("next is not null").isEmpty():
            return roots
        roots = joined.select("word", F.coalesce("next", "root").alias("root"))


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Every counted word (``word, n``) with the more frequent word it is a variant of.

    ``form`` is the most frequent near word (the first in code-point order of
    equal ones) if it occurs at least ``ratio`` times as often, else null;
    ``form_n`` is its count, ``n_near`` the number of near words, and ``root``
    where following the forms ends.
    """
    words = stored(words, "words")
    pairs = stored(near_pairs(words), "near-words")
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = both.groupBy("word").agg(F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"), F.count("*").alias("n_near"))
    frequent = -F.col("best.n") >= ratio * F.col("n")
    forms = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n")), "forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
