"""Corpus operators on small rows made up here, odd ones included, against brute force or an exact round trip."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest

from pyspark.sql import functions as F

from levelscope.llm import (arc_convert, decontamination, exact_dedup, language_id, line_dedup, main_text, mixing,
                            near_dedup, token_files, toxicity)
from levelscope.llm.components import components
from levelscope.llm.tokenizing import word_tokenizer

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdefgh") for _ in range(RNG.randint(2, 7))) for _ in range(400)]
# ``size``, ``score`` and ``text_key`` clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, size string, score string, text_key string"


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


LONG = prose(20_000)
BASE = prose(200)
NEAR = BASE.replace(BASE.split()[100], "changed", 1)
TEXTS = [None, "", " \n\t", "one", BASE, BASE, NEAR, BASE.upper(), LONG, LONG + " more", prose(60), "é ü ß 12.5!",
         BASE.replace(" ", "\n"), prose(30)]


def docs_df(spark, texts=TEXTS):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_copies_are_grouped_and_the_longest_stays(spark):
    got = {r.doc_id: r for r in exact_dedup.find_copies(docs_df(spark)).collect()}
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    for members in groups.values():
        keep = max(members, key=lambda i: (len(TEXTS[i] or ""), -i))
        assert {(got[i].keep_id, got[i].group_size, got[i].kept == (i == keep)) for i in members} == {
            (keep, len(members), True)}
    assert exact_dedup.find_copies(docs_df(spark, [])).count() == 0


def test_digests_that_collide_are_replaced(spark):
    docs = docs_df(spark, [f"text {i}" for i in range(600)])  # more texts than a one-byte digest can tell apart
    assert exact_dedup.find_copies(docs, digest_bytes=1).where("kept").count() == 600


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 5000)
    token_files.write_corpus(docs_df(spark), str(tmp_path / "tokens"), tokenizer, 1)
    start = 0
    for row in token_files.read_documents(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        ids = np.append(np.frombuffer(word_tokenizer(tokenizer).whole(TEXTS[row.doc_id] or ""), "<u4"), 1)
        assert row.ids == ids.tolist() and (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(ids.astype("<u4").tobytes())
        start += len(ids)
    mixed = docs_df(spark).orderBy(F.desc("doc_id")).coalesce(1)
    token_files.write_corpus(mixed, str(tmp_path / "mixed"), tokenizer, 1, by_id=False)
    found = token_files.read_documents(spark, str(tmp_path / "mixed")).orderBy("start").collect()
    assert [r.doc_id for r in found] == list(range(len(TEXTS)))[::-1]
    token_files.write_corpus(docs_df(spark, []), str(tmp_path / "none"), tokenizer, 1)
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0


def test_mix_meets_its_targets(spark):
    assert mixing.targets([10, 100, 100], [3, 1, 2], 315, 2) == pytest.approx([20, 295 / 3, 590 / 3])
    quotas = mixing.split_quotas([7, 0, 50], 5, 1)
    assert quotas.sum(axis=0).tolist() == [7, 0, 50] and set(quotas.sum(axis=1)) <= {11, 12}
    docs = docs_df(spark, [prose(n % 40) for n in range(300)])
    planned = mixing.plan_mix(docs, ["doc_id", "source"]).collect()
    assert len(planned) == 300
    for source in {r.doc.source for r in planned}:
        rows = [r for r in planned if r.doc.source == source]
        assert sum(r["size"] * len(r.copies) for r in rows) == pytest.approx(rows[0].target, abs=20)
        assert {r.source_size for r in rows} == {sum(r["size"] for r in rows)}
        # Every document is taken once before any is taken twice.
        times = [len(r.copies) for r in rows if r["size"]]
        assert max(times) <= 2 and max(times) - min(times) <= 1
    made = mixing.mixed_documents(docs)
    assert made.columns == docs.columns
    expected = {r.doc.doc_id: len(r.copies) for r in planned if r.copies}
    assert {r.doc_id: r["count"] for r in made.groupBy("doc_id").count().collect()} == expected
    assert mixing.mixed_documents(docs_df(spark, [])).count() == 0


def test_shards_get_their_quotas_of_drawn_blocks(spark):
    docs = docs_df(spark, [prose(10) for _ in range(1000)])
    settings = mixing.MixSettings(least_shards=4, blocks_per_shard=50)
    planned = mixing.plan_mix(docs, ["doc_id"], settings).collect()
    words = [sum(r["size"] for r in planned for copy in r.copies if copy.shard == shard) for shard in range(4)]
    assert sum(words) == pytest.approx(15_000, abs=20) and min(words) > 0.8 * max(words)
    again = mixing.plan_mix(docs.repartition(7), ["doc_id"], settings).collect()
    assert sorted(map(str, planned)) == sorted(map(str, again))


def test_near_copies_share_a_class(spark):
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs_df(spark)).collect()}
    assert {got[i] for i in (4, 5, 6, 7, 12)} == {4} and got[9] == got[8] == 8
    assert all(got[i] == i for i in (0, 1, 2, 3, 10, 11, 13)) and len(got) == len(TEXTS)
    assert near_dedup.near_duplicates(docs_df(spark, [])).count() == 0


def test_copies_meet_through_an_original_in_their_middle(spark):
    original = [f"word{i}" for i in range(400)]

    def copy(n):  # 0.86 like the original, 0.75 like each other
        return " ".join(f"new{n}" if i % 66 == 2 * n + 5 else word for i, word in enumerate(original))

    texts = [copy(n) for n in range(30)]
    texts.insert(15, " ".join(original))
    got = near_dedup.near_duplicates(docs_df(spark, texts)).collect()
    assert len(got) == 31 and {r.class_id for r in got} == {0}


def test_alignment_counts_the_words_of_common_runs():
    def shingled(words):
        return np.array([hash(tuple(words[i: i + 5])) % 2**32 for i in range(len(words) - 4)], np.uint32)

    rng = np.random.default_rng(3)
    for _ in range(50):
        words = [[int(x)] for x in rng.integers(0, 5000, 200)]
        edited = [list(word) for word in words]
        for place in rng.integers(0, 200, rng.integers(0, 12)):
            edited[place] = [[], [9000 + int(place)], words[place] + [9000]][rng.integers(3)]  # deleted, replaced or followed by a new word
        # An edit ends a run; one that adds a word after its own keeps that word in the run before.
        common, run = 0, 0
        for old, new in zip([*words, [-1]], [*edited, []], strict=True):
            run += new[:1] == old
            if new != old:
                common, run = common + run * (run >= 5), 0
        a, b = sum(words, []), sum(edited, [])
        assert near_dedup.alignment(shingled(a), shingled(b), 0.5) == pytest.approx(common / (len(a) + len(b) - common))


def test_rising_subsequence_is_the_longest():
    rng = np.random.default_rng(4)
    for _ in range(50):
        places = rng.permutation(30)[:rng.integers(1, 20)]
        longest = [1] * len(places)
        for i in range(len(places)):
            longest[i] = 1 + max([longest[j] for j in range(i) if places[j] < places[i]], default=0)
        found = near_dedup._rising(places)
        assert len(found) == max(longest) and (np.diff(found) > 0).all() and (np.diff(places[found]) > 0).all()


def test_copies_with_scattered_edits_are_found(spark):
    rng, texts = random.Random(8), []
    for _ in range(30):
        original = prose(300).split()
        texts += [" ".join(original), " ".join("changed" if rng.random() < 0.04 else word for word in original)]
    got = near_dedup.near_duplicates(docs_df(spark, texts)).collect()
    found = sum(r.doc_id % 2 == 1 and r.class_id == r.doc_id - 1 for r in got)
    assert found >= 27 and all(r.class_id // 2 == r.doc_id // 2 for r in got)


def test_texts_with_a_common_passage_are_grouped_as_by_all_pairs(spark):
    rng, passage = random.Random(9), prose(45)
    texts = [f"{passage} {prose(rng.randint(4, 16))}" for _ in range(60)]
    words = [text.split() for text in texts]
    shingled = [np.array([zlib.crc32(" ".join(w[i: i + 5]).encode()) for i in range(len(w) - 4)], np.uint32) for w in words]
    root = list(range(60))
    for i in range(60):
        for j in range(i):
            if near_dedup.alignment(shingled[i], shingled[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs_df(spark, texts)).collect()}
    assert [got[i] for i in range(60)] == root and len(set(root)) < 60


def test_components_end_at_their_least_node(spark):
    chain = [(i, i + 1) for i in range(20)] + [(100, 50), (100, 70), (70, 70)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {100: 50, 70: 50}


def test_benchmark_items_are_found(spark):
    items = [prose(30), prose(12), "too short", None]
    hidden = [f"{prose(50)} {items[0].upper()} {prose(9)}", f"{prose(8)}, {items[1].replace(' ', ', ')}"]
    frame = spark.createDataFrame(list(enumerate([*items, items[0]])), "item_id long, text string")
    docs = docs_df(spark, TEXTS + hidden)
    got = {(r.doc_id, r.item_id): r.similarity for r in decontamination.find_leaks(docs, frame).collect()}
    n = len(TEXTS)
    assert got == {(n, 0): 1.0, (n, 4): 1.0, (n + 1, 1): 1.0}
    clean = decontamination.without_leaks(docs, frame)
    assert clean.count() == n and clean.columns == docs.columns
    assert decontamination.find_leaks(docs, frame.limit(0)).count() == 0


def test_an_edited_leak_of_a_repeated_item_is_found(spark):
    item = prose(54).split()
    leak = [*item[:-2], "changed", item[-1]]
    items = spark.createDataFrame([(i, " ".join(item)) for i in range(10)], "item_id long, text string")
    got = decontamination.find_leaks(docs_df(spark, [f"{prose(20)} {' '.join(leak)}"]), items).collect()
    assert {r.item_id for r in got} == set(range(10)) and min(r.similarity for r in got) > 0.9


def test_repeated_passages_stay_once(spark):
    passage = "\n".join(prose(10) for _ in range(12))
    texts = [f"{prose(5)}\n{passage}\n{prose(6)}", f"{prose(7)}\n{prose(4)}\n{passage}", None, "", "a\nb", "\n\n\n"]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs_df(spark, texts)).collect()}
    assert [got[i].text for i in (0, 2, 3, 4, 5)] == [texts[i] for i in (0, 2, 3, 4, 5)]
    assert got[1].removed_lines == 12
    assert [line for line in texts[1].split("\n") if line not in passage] == [
        line for line in got[1].text.split("\n") if line not in passage]


def test_short_repeated_passages_go_whole(spark):
    passages = ["\n".join(prose(8) for _ in range(n)) for n in (2, 3, 4, 5, 6, 12)] + [f"{prose(8)}\n\n{prose(8)}"]
    line = prose(8)  # alone between blank lines, so it stays
    own = [[f"{prose(5)}\n\n{line}\n\n{prose(6)}" for _ in passages] for _ in range(2)]
    texts = ["\n".join(part for pair in zip(mine, passages) for part in pair) for mine in own]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs_df(spark, texts)).collect()}
    assert got[0].text == texts[0] and got[1].text == "\n".join(own[1])
    assert got[1].removed_lines == sum(p.count("\n") + 1 for p in passages)


def test_removed_lines_match_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    texts = ["a\na\na\nb", "x\ny\nx\ny\nx"] + ["\n".join(rng.choice("cdefghi") for _ in range(rng.randrange(9))) for _ in range(40)]
    seen, where = {}, {}
    for i, text in enumerate(texts):
        lines = text.split("\n")
        for at, pair in enumerate(zip(lines, lines[1:])):
            where.setdefault(pair, []).append((i, at))
    for pair, places in where.items():
        for n, (i, at) in enumerate(places):
            if len(places) > 1:
                seen.setdefault(i, ([], []))[n > 0].extend((at, at + 1))
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_passages(docs_df(spark, texts)).collect()}
    for i, text in enumerate(texts):
        first, later = seen.get(i, ((), ()))
        assert got[i] == "\n".join(line for at, line in enumerate(text.split("\n")) if at in first or at not in later)
    assert (got[0], got[1]) == ("a\na\nb", "x\ny\nx")


def test_only_documents_that_may_lose_lines_are_marked(spark):
    docs = spark.range(20_000).selectExpr("if(id = 7, null, id * 3) doc_id", "'a text' text")
    found = docs.where("doc_id % 100 = 0 or doc_id is null")
    marked = {r.doc_id for r in line_dedup.with_marks(docs, found).where("marked").collect()}
    wanted = {r.doc_id for r in found.collect()}
    assert wanted <= marked and len(marked) < len(wanted) + 20
    assert line_dedup.with_marks(docs, found.limit(0)).where("not marked").count() == 20_000


def test_texts_are_sorted_out_before_they_are_shuffled(spark, capsys):
    texts = [f"own {i}\nline {i}\nof {i}" for i in range(300)] + ["x\ny", "z\nx\ny"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # all joins as for a large corpus
    try:
        shortened = line_dedup.remove_repeated_passages(docs_df(spark, texts))
        shortened.explain()
        got = {r.doc_id: (r.text, r.removed_lines) for r in shortened.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert got == {i: (text, 0) for i, text in enumerate(texts[:-1])} | {301: ("z", 2)}
    shuffled = re.findall(r"Exchange hashpartitioning\(doc_id.*\n.*Project .*\btext#.*\n.*", capsys.readouterr().out)
    assert len(shuffled) == 1 and "Filter" in shuffled[0] and "marks#" in shuffled[0]


def test_toxic_words_are_learned(spark):
    texts = [prose(40) + (" awfulword " if i % 4 == 0 else " ") + prose(40) for i in range(400)] + [None, ""]
    labelled = spark.createDataFrame(
        [(i, t, None if i == 1 else int(i % 4 == 0 and i < 400)) for i, t in enumerate(texts)],
        "doc_id long, text string, toxic int")
    model = toxicity.train(labelled.where("doc_id % 3 != 0 or doc_id >= 400"))
    got = {r.doc_id: r.score for r in toxicity.score(labelled, model).collect()}
    held_out = range(0, 400, 3)
    assert np.mean([(got[i] >= 0.5) == (i % 4 == 0) for i in held_out]) > 0.97 and got[400] == got[401] < 0.5
    nothing = toxicity.train(labelled.limit(0))
    assert toxicity.score(labelled, nothing).where("score > 0.5").count() == 0


def test_languages_are_told_apart(spark):
    sets = {"xx": "abcdefgh", "yy": "efghijkl", "zz": "жзийклмн"}  # made-up languages
    def text(lang, n):
        return " ".join("".join(RNG.choice(sets[lang]) for _ in range(5)) for _ in range(n))
    rows = [(i, text(lang, 200), lang) for i, lang in enumerate(list(sets) * 20)]
    model = language_id.train(spark.createDataFrame([*rows, (99, None, "xx"), (98, "q", None)],
                                                    "doc_id long, text string, lang string"))
    asked = [text(lang, 30) for lang in list(sets) * 5]
    assert model.predict(asked)[0] == list(sets) * 5
    assert model.predict([None, "", "12 34"])[0] == ["und"] * 3
    assert language_id.LanguageFilter.build((), np.empty(0, int), np.empty(0, np.uint64)).predict(["abc"])[0] == ["und"]


def test_arc_becomes_warc(spark, tmp_path):
    bodies = [b"first page", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\nfirst page", b"", b"\xff\x00 bytes\r\n\r\nWARC/1.1\r\n", b""]
    for version, fields in ((1, b""), (2, b" 200 - - 0 x.arc")):
        head = b"%d 0 Archive\nfields\n" % version
        data = b"filedesc://x 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(head), head)
        for i, body in enumerate(bodies):
            data += b"http://a b/%d-%d 192.0.2.1 2001020304050%d text/html%s %d\n%s\n" % (
                version, i, i, fields, len(body), body)
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"part-{version}.arc").write_bytes(data)
    arc_convert.arc_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    got = {r.url.rpartition("/")[2]: r for r in arc_convert.read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(got) == 10 and got["1-3"].date == "2001-02-03T04:05:03Z"
    assert sorted(k for k, r in got.items() if r.record_type == "response") in (
        [["1-1", "1-3", "1-4"], ["2-1", "2-3", "2-4"], ["1-1", "1-3", "2-4"], ["1-1", "2-3", "1-4"], ["1-3", "1-4", "2-1"],
         ["1-1", "2-3", "2-4"], ["1-3", "2-1", "2-4"], ["1-4", "2-1", "2-3"]])
    assert {r.payload_bytes for k, r in got.items() if k[-1] in "01"} == {10}
    with pytest.raises(ValueError, match="no ARC header line"):
        list(arc_convert.arc_records(b"not an archive\n"))


def test_main_text_of_labelled_layouts(spark):
    def page(i):
        main = [prose(12) + " & more.", prose(20) + "."]
        body = "".join(f"<p>{p.replace('&', '&amp;')}</p>" for p in main)
        return (f'<title>t</title><nav><a href="/">{prose(2)}</a></nav><div class="post">{body}</div>'
                f'<div class="comments"><p>{prose(9)}.</p></div><script>x("</p>")</script>', "\n".join(main))
    pages = [page(i) for i in range(60)]
    model = main_text.train(spark.createDataFrame(pages[:40], "html string, main_text string"))
    assert [model.text(html) for html, _ in pages[40:]] == [text for _, text in pages[40:]]
    first, second = prose(12), prose(20)
    unclosed = f"<div class='post'><p>{first}\n <b>end.</b><p>{second}."
    frame = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", unclosed)],
                                  "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(frame, model).collect()}
    text = f"{first} end.\n{second}."
    assert got == {1: ("", 0), 2: ("", 0), 3: (text, len(text))}
