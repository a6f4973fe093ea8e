"""The training-data operators against brute force on small rows, odd ones included.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from flowsieve.llm import (
    co_training, decontamination, host_trust, language_model, line_dedup, line_rules, packing, repeated_passages, simhash, token_rollup,
)
from flowsieve.llm.components import connected_components
from flowsieve.llm.jobs import default_tokenizer

KIND = "doc_id long, text string, lang string, source string, n_chars long, start int, fingerprint string"


def _docs(spark, texts):
    """Documents with a null id, a repeated row and columns whose names operators use themselves."""
    rows = [(i, t, "en", "a", len(t or ""), 7, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, texts[0], None, None, None, None, None)], KIND).repartition(3)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    passage = " ".join(pick.choices(words, k=70))
    out = [" ".join(pick.choices(words, k=pick.randint(1, 200))) for _ in range(30)]
    out += [f"{pick.choice(words)} {passage} {pick.choice(words)}" for _ in range(8)]
    return [*out, out[0], out[0], passage, "a " * 5000, None, "", " \n\t", "one", "É <|endoftext|> don't\x1c x", "last"]


def test_components_of_a_long_chain_a_star_and_a_pair(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, 100 + i) for i in range(1, 30)] + [(201, 200), (5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {100 + i: 100 for i in range(30)} | {200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_links_join_all_within_two_bits(spark):
    pick = random.Random(3)
    values = {pick.getrandbits(64) for _ in range(40)}
    values |= {v ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for v in list(values) for _ in range(4)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2)
    found = {r.node: r.component for r in connected_components(links).collect()}
    near = defaultdict(set)
    for a in signed:
        near[a] = {b for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    for a in signed:
        seen, todo = {a}, [a]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        assert found.get(a, a) == min(seen)
    with pytest.raises(ValueError):
        simhash.fingerprint_links(links, 3)


def test_near_duplicates_group_copies_and_keep_the_first(spark, texts):
    docs = _docs(spark, texts)
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[38].component_id == found[39].component_id == 0
    empty = texts.index(None)
    assert {found[i].component_id for i in range(empty, empty + 3)} == {empty}
    assert found[empty].fingerprint == "0" * 16
    assert found[texts.index("one")].fingerprint == f"{xxh64_intdigest(b'one', 42):016x}"
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {38, 39}.isdisjoint(ids := [r.doc_id for r in kept.collect()])
    assert len(ids) == len(set(ids)) and None in ids
    assert simhash.near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("group_size", [20_000, 1])
def test_repeated_passages_equal_brute_force(spark, texts, group_size):
    docs = _docs(spark, texts)
    words = [(t or "").encode().split() for t in texts]
    first = {}
    for i, w in enumerate(words):
        for j in range(len(w) - 49):
            first.setdefault(tuple(w[j : j + 50]), i)
    for r in repeated_passages.remove_repeated_passages(docs, 50, group_size).collect():
        w = words[r.doc_id or 0]
        gone = {k for j in range(len(w) - 49) if first[tuple(w[j : j + 50])] < (r.doc_id or 0) for k in range(j, j + 50)}
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.text.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
    assert repeated_passages.remove_repeated_passages(docs.where("false")).count() == 0


def test_line_runs_go_where_they_are_not_the_first(spark):
    pick = random.Random(1)
    texts = ["\n".join(pick.choices("abcde", k=pick.randint(0, 12))) for _ in range(40)] + ["x\n\n x \nx\nx\nx", None, "", "end"]
    lines = [[x.strip(" ") for x in (t or "").split("\n") if x.strip(" ")] for t in texts]
    first = {}
    for i, own in enumerate(lines):
        for j in range(len(own) - 2):
            first.setdefault(tuple(own[j : j + 3]), (i, j))
    docs = _docs(spark, texts)
    found = line_dedup.remove_repeated_lines(docs, 3)
    assert found.columns == [*docs.columns, "lines_removed"]
    for r in found.collect():
        own = lines[r.doc_id or 0]
        gone = {k for j in range(len(own) - 2) if first[tuple(own[j : j + 3])] < (r.doc_id or 0, j) for k in range(j, j + 3)} if r.doc_id is not None else set()
        assert r.lines_removed == len(gone)
        assert r.text == (texts[r.doc_id or 0] if not gone else r.text)
        assert [x.strip(" ") for x in (r.text or "").split("\n") if x.strip(" ")] == [x for k, x in enumerate(own) if k not in gone]


def test_long_lines_go_where_they_are_not_the_first(spark):
    pick = random.Random(7)
    pool = [" ".join(f"{c}{i}" for i in range(n)) for c, n in zip("abcdefgh", (1, 2, 3, 4, 5, 6, 9, 1), strict=True)]
    texts = ["\n".join(pick.choices(pool, k=pick.randint(1, 6))) for _ in range(60)] + [pool[6], pool[6], "end"]
    lines = [t.split("\n") for t in texts]
    runs = [
        (i, j, tuple(own[j : j + n])) for i, own in enumerate(lines) for n in (1, 2, 3) for j in range(len(own) - n + 1)
        if n == 3 or len(" ".join(own[j : j + n]).split()) >= 6
    ]
    first, gone = {}, defaultdict(set)
    for i, j, run in runs:
        if first.setdefault(run, (i, j)) < (i, j):
            gone[i].update(range(j, j + len(run)))
    for r in line_dedup.remove_repeated_lines(_docs(spark, texts), 3, 6).where("doc_id is not null").collect():
        assert r.lines_removed == len(gone[r.doc_id])
        assert r.text == "\n".join(x for k, x in enumerate(lines[r.doc_id]) if k not in gone[r.doc_id])
    assert len(gone[61]) == 1


def test_line_removal_keeps_columns_of_any_name(spark):
    docs = _docs(spark, ["a\nb\nc", "a\nb\nc\nd", "a\nb\nc"])
    clashing = docs.selectExpr("*", *[f"doc_id as {c}" for c in ("_gone", "_doc_id", "gone", "lines", "row", "text_hash", "removed", "lines_removed")])
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(clashing, 3).where("doc_id is not null").collect()}
    assert [(found[i].text, found[i].lines_removed, found[i].gone, found[i].row) for i in (0, 1, 2)] == [("a\nb\nc", 0, 0, 0), ("d", 3, 1, 1), ("", 3, 2, 2)]
    kept = line_dedup.keep_new_lines(clashing, 3)
    assert kept.columns == clashing.columns and {r.doc_id: r.lines_removed for r in kept.collect() if r.doc_id is not None} == {0: 0, 1: 1}
    assert line_dedup.remove_repeated_lines(docs.limit(0)).collect() == []


def test_quality_rules_keep_prose_and_reject_lists_and_repetition(spark):
    prose = "\n".join(" ".join(f"word{10 * i + j}" for j in range(10)) + "." for i in range(4))
    links = "\n".join(" | ".join(f"item{i}{j}" for j in range(9)) for i in range(4))
    docs = _docs(spark, [prose, links, prose + "\n" + links[:60], "again and again " * 30, None, "", "short."])
    found = {r.doc_id: r for r in line_rules.judge_documents(docs).collect()}
    assert [found[i].kept for i in range(7)] == [True, False, True, False, False, False, False]
    assert found[2].text == prose
    assert found[3].n_repeat_words == 90 and found[3].base_failed
    assert (found[4].n_words, found[4].word_chars, found[4].n_dup_lines) == (0, 0, 0)


def test_packing_returns_every_id_once_and_pads_nothing(spark, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(_docs(spark, texts[:-1] + ["last"]), default_tokenizer(spark), 1, 256).collect()
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert all(r.length == 256 or r.length & (r.length - 1) == 0 for r in rows)
    by_doc = defaultdict(dict)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        by_doc[r.doc_id][r.start] = bytes(r.ids)
    for i, text in enumerate(texts):
        joined = b"".join(by_doc[i][s] for s in sorted(by_doc[i]))
        assert np.frombuffer(joined, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]


def test_ids_of_odd_words_are_those_of_the_plain_tokenizer(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ["<|ENDOFTEXT|> Hi", "a<|endoftext|> B", "ÉÉ It'S İx K x1Y", "\x1fA\x85b C\x00", "Don't WE'LL A__b ...", "  "]:
        ids = np.frombuffer(default_tokenizer(spark).encode(text.encode()), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_token_totals_follow_signed_changes_and_count_a_batch_once(spark, tmp_path):
    kind = "source string, lang string, tokenizer string, tokens long"
    first = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), (None, "en", "v1", 1)], kind)
    rollup = token_rollup.TokenRollup(spark, str(tmp_path))
    assert rollup.totals().count() == 0
    assert rollup.commit("one", token_rollup.inserted(first))
    assert not rollup.commit("one", token_rollup.inserted(first))
    before, after = first.where("tokens = 7"), spark.createDataFrame([("a", "en", "v2", 9)], kind)
    assert token_rollup.TokenRollup(spark, str(tmp_path)).commit("two", token_rollup.revised(before, after))
    rollup.commit("three", token_rollup.deleted(first.where("source is null")))
    assert {tuple(r) for r in rollup.totals().collect()} == {("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 9)}


def test_language_model_is_a_distribution_and_prefers_what_it_has_seen(spark):
    pick = random.Random(2)
    texts = [" ".join(["the quick brown fox", "a slow green turtle"][pick.random() < 0.5] for _ in range(9)) for _ in range(60)]
    rows = spark.createDataFrame([(t.encode(),) for t in texts], "text binary")
    model = language_model.fit(rows, shards=3)
    words = [w.encode() for w in "the quick brown fox a slow green turtle".split()] + [language_model.END]
    numbers = np.append(model.words.numbers(np.array([xxh64_intdigest(w) for w in words], np.uint64)), -1)
    for before in (numbers[0], numbers[3]):
        pairs = np.array([[before, n] for n in numbers]).reshape(-1)
        chances = model.log10_probability(pairs, np.array([0]))[1::2]
        assert (10**chances).sum() == pytest.approx(1)
    scored = language_model.score_corpus(_docs(spark, [*texts, None, "unknown"])).collect()
    assert len(scored) == 64
    assert all(r.score > r.base_score for r in scored if r.n_tokens > 5)
    assert language_model.score_corpus(_docs(spark, texts).where("false")).count() == 0


@pytest.mark.parametrize("order", [2, 3, 4])
def test_language_model_equals_brute_force_for_longer_contexts(spark, order):
    pick = random.Random(8)
    texts = [pick.choices("abcdef", [9, 5, 3, 2, 1, 1], k=pick.randint(0, 9)) for _ in range(50)]
    model = language_model.fit(spark.createDataFrame([(" ".join(t).encode(),) for t in texts], "text binary").repartition(3), 3, order)
    counts = {order: Counter()}
    for text in texts:
        padded = ["<"] * (order - 1) + text + [">"]
        counts[order].update(zip(*(padded[i:] for i in range(order)), strict=False))
    for n in range(order - 1, 1, -1):
        counts[n] = Counter(run[1:] for run in counts[n + 1])
    hashes = {w: xxh64_intdigest(language_model.END if w == ">" else w.encode()) for w in "abcdefz>"}

    def chance(run):
        if len(run) == 1:
            return model.word_probability(model.words.numbers(np.array([hashes[run[0]]], np.uint64)))[0]
        held, taken = counts[len(run)], model.runs[len(run) - 2].discounts
        seen = [n for other, n in held.items() if other[:-1] == run[:-1]]
        if not seen:
            return chance(run[1:])
        return (held[run] - taken[min(held[run], 3)] + sum(taken[min(n, 3)] for n in seen) * chance(run[1:])) / sum(seen)

    for text in [*texts[:9], list("abzaab"), list("ffedz")]:
        padded = ["<"] * (order - 1) + text + [">"]
        numbers = model.words.numbers(np.array([hashes[w] for w in [*text, ">"]], np.uint64))
        expected = [chance(run) for run in zip(*(padded[i:] for i in range(order)), strict=False)]
        assert 10 ** model.log10_probability(numbers, np.array([0])) == pytest.approx(expected)


def test_language_model_takes_few_bytes_for_each_run_of_words(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(language_model, "run_dir", lambda *_: str(tmp_path))
    pick = random.Random(5)
    texts = [[str(int(pick.paretovariate(0.7))) for _ in range(400)] for _ in range(150)]
    language_model.fit(spark.createDataFrame([(" ".join(t).encode(),) for t in texts], "text binary").coalesce(1), 2, 3)
    runs = {run for t in texts for run in zip(["<", "<", *t], ["<", *t, ">"], [*t, ">"], strict=False)}
    assert sum(f.stat().st_size for f in tmp_path.iterdir()) < 12 * len(runs)


def test_language_model_scores_tables_as_it_scores_single_texts(spark):
    pick = random.Random(6)
    texts = [" ".join(pick.choices("abcdefgh", range(1, 9), k=pick.randint(0, 30))) for _ in range(80)]
    rows = [(None if i % 9 == 0 else i // 2, i, None if i == 7 else t.encode()) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, place int, text binary").repartition(4)
    model = language_model.fit(docs.where("place < 40").select("text"), 3, 3)
    scored = {r.place: r for r in language_model.score(docs, model).collect()}
    assert sorted(scored) == [*range(80)]
    for doc_id, place, text in rows:
        words = [*(text or b"").split(), language_model.END]
        numbers = model.words.numbers(np.array([xxh64_intdigest(w) for w in words], np.uint64))
        assert (scored[place].doc_id, scored[place].n_tokens, scored[place].n_known) == (doc_id, len(words), (numbers >= 0).sum())
        assert scored[place].score == pytest.approx(model.log10_probability(numbers, np.array([0])).sum())


def test_leaks_are_found_exact_and_edited_and_clean_texts_are_not(spark):
    pick = random.Random(4)
    words = [f"word{i}" for i in range(400)]
    items = [pick.sample(words, 40) for _ in range(5)]
    edited = [w if i % 8 else "changed" for i, w in enumerate(items[1])]
    around = [" ".join(pick.choices(words, k=300)) for _ in range(4)]
    texts = [f"{around[0]} {' '.join(items[0]).upper()}. {around[1]}", f"{around[2]} {' '.join(edited)}", around[3], None, "", "end"]
    benchmark = spark.createDataFrame([*((i, " ".join(w)) for i, w in enumerate(items)), (8, "too short"), (9, None), (None, "x y z a b")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(_docs(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1)}
    assert (found[0, 0].score, found[0, 0].start, found[0, 0].end) == (1.0, 300, 340)
    assert {r.doc_id for r in decontamination.remove_leaking(_docs(spark, texts), benchmark).collect()} == {2, 3, 4, 5, None}


def test_leaks_with_every_fifth_word_replaced_are_found_beside_exact_ones(spark):
    item = [f"word{i}" for i in range(40)]
    edited = " ".join(w if i % 5 else "changed" for i, w in enumerate(item, 1))
    texts = [f"before {edited} after", " ".join(item), " ".join(item[:19]), "end"]
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontamination.find_leaks(_docs(spark, texts), benchmark).collect()}
    assert found == {0: pytest.approx(28.5 / 40), 1: 1.0}


def test_leaks_equal_an_alignment_with_every_document(spark):
    pick = random.Random(8)
    words = [f"word{i}" for i in range(300)]
    items = {i: pick.choices(words, k=pick.choice([2, 3, 5, 12, 40])) for i in range(12)}

    def edited(item):
        share, kind = pick.uniform(0, 0.45), pick.choice(["replace", "leave out", "add"])
        out = []
        for w in item:
            change = pick.random() < share
            out += [w] if not change else {"replace": ["other"], "leave out": [], "add": [w, "other"]}[kind]
        return out

    texts = [" ".join([*pick.choices(words, k=60), *edited(items[i % 12]), *pick.choices(words, k=60)]) for i in range(80)]
    every = {step: " ".join("other" if i % step == 0 else w for i, w in enumerate(items[11], 1)) for step in (3, 4)}
    docs = spark.createDataFrame(list(enumerate([*texts, *every.values()])), "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id long, text string")).collect()
    expected = {
        (d.doc_id, i) for d in docs.collect() for i, item in items.items()
        if decontamination.align(item, d.text.split())[0] >= (0.5 if len(item) >= 4 else 1)
    }
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(expected) > 40
    assert decontamination.find_leaks(docs.limit(0), spark.createDataFrame([], "item_id long, text string")).collect() == []


def test_line_ends_and_scripts_do_not_decide_about_prose(spark):
    # Made-up prose: Windows line ends, tabs and no-break spaces at line ends, Hindi, Arabic, Japanese; then shouting.
    pick = random.Random(1)

    def prose(words, stop, end):
        return end.join(" ".join(pick.sample(words.split(), 10)) + stop for _ in range(3)) + end

    english = "the red boats went out before dawn and came home late with little to show for it"
    texts = [
        *(prose(english, ".", end) for end in ("\r\n", "\t\n", "\xa0\n")), prose("नावें भोर से पहले निकलीं और देर घर लौटीं उनके पास दिखाने को कम था", "।", "\n"),
        prose("خرجت القوارب قبل الفجر وعادت متأخرة إلى البيت ومعها القليل من السمك", "؟", "\n"),
        prose("ふね は よあけ まえ に でて おそく かえり みせる もの すこし だけ", "。", "\n"), prose(english, ".", "\n").upper(),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.kept for r in line_rules.judge_documents(docs).orderBy("doc_id").collect()] == [True] * 6 + [False]
    assert line_rules.judge_documents(docs.limit(0)).collect() == []


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    def page(url, *targets):
        return url, "".join(f'<a href="{t}">x</a>' for t in targets)

    pages = [
        page("http://good.org/1", "https://friend.net/x", "/own"), page("https://Friend.net/", "//far.net"), page("http://far.net/?q=/a"),
        page("http://farm.net/1", "http://bad.com/de/1"), page("http://bad.com/de/1#a"), page("nothing"), (None, None),
    ]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    rules = [host_trust.Rule.parse(r) for r in ("allow org/", "block com/de/", "allow bad.com/de/ok")]
    found = {r.page_id: r for r in host_trust.judge_urls(frame, rules).collect()}
    assert [found[i].verdict for i in range(7)] == ["allow", "allow", "allow", "block", "block", "allow", "allow"]
    assert found[0].trust > found[1].trust > found[2].trust > 0 and found[3].distrust > 0
    assert [(found[i].host, found[i].path, found[i].rule) for i in (1, 4, 5)] == [("friend.net", "/", None), ("bad.com", "/de/1", "com/de/"), ("", "", None)]


def test_hosts_with_ruled_and_unruled_pages_are_seeds_by_their_ruled_ones(spark):
    urls = ["a.com/ok/1", "a.com/ok/2", "a.com/bad/1", "a.com/x", "b.com/ok/1", "b.com/bad/1", "b.com/bad/2", "b.com/x", "c.net/", "d.net/"]
    html = {3: '<a href="http://c.net/">x</a>', 9: '<a href="http://b.com/x">x</a>'}
    frame = spark.createDataFrame([(i, "http://" + u, html.get(i, "")) for i, u in enumerate(urls)], "page_id long, url string, html string")
    rules = [host_trust.Rule.parse(r) for r in ("allow com/ok/", "block com/bad/")]
    found = {r.page_id: r for r in host_trust.judge_urls(frame, rules).collect()}
    assert [found[i].verdict for i in (3, 7, 8, 9)] == ["allow", "block", "allow", "block"]
    assert found[3].trust == pytest.approx(0.15 * 2 / 6) and found[3].distrust == pytest.approx(0.15 / 6)
    assert found[8].trust > 0 and found[9].distrust > 0


def test_co_training_learns_bad_words_and_keeps_good_documents(spark):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(80)]
    texts = [" ".join(pick.choices(words, k=40) + ["vile"] * (i % 4 == 0)) for i in range(400)] + [None]
    docs = _docs(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(0, 400) if i % 5] + [(0, None, None)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r.kept for r in co_training.classify(docs, labels).collect() if r.doc_id is not None}
    held_out = [i for i in range(400) if i % 5 == 0]
    assert Counter(found[i] == (i % 4 > 0) for i in held_out)[True] >= 0.95 * len(held_out)
    assert co_training.classify(docs, labels.where("false")).where(~F.col("kept")).isEmpty()


def test_co_training_learns_from_few_labels_and_ignores_those_of_absent_documents(spark):
    texts = ["vile words here" if i % 2 else f"a calm text {i}" for i in range(60)]
    docs = _docs(spark, texts)
    few = [(i, 1, i % 2) for i in range(6)]
    absent = [(1000 + i, 1, 0) for i in range(5000)]
    for rows in (few, few[:2], [(i, 1, i % 2) for i in range(60)] + absent):
        labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
        found = co_training.classify(docs, labels, co_training.Settings(max_labelled=100)).where("doc_id is not null").collect()
        assert len(found) == 61 and all(r.probability is not None for r in found)
        if len(rows) > 60:
            assert all(r.kept == (r.doc_id % 2 == 0) for r in found)
    assert co_training.classify(docs.limit(0), labels).collect() == []
