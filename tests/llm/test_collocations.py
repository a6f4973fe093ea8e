"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from flowsieve.llm import collocations

SCHEMA = "doc_id long, lang string, text string, phrase string, n long"


def brute_force(rows, min_count, most_words, top):
    counts, words = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            parts = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(parts)
            for length in range(1, most_words + 1):
                counts[lang or "und"].update(tuple(parts[i : i + length]) for i in range(len(parts) - length + 1))
    out = []
    for lang, seen in counts.items():
        phrases = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        covered = {q[i : i + k] for q, a in phrases.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if a >= seen[q[i : i + k]]}
        found = []
        for p, a in phrases.items():
            if p not in covered:
                score, _, l, r = min((1000 * a * words[lang] // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few words, so that phrases repeat; with ends of pieces, odd letters, nulls and a very long text."""
    draw = random.Random(5)
    words = ["The", "the", "a", "Straße", "naïve", "x y", "ÉTÉ", "état", "b", "c", "d"]
    rows = []
    for i in range(150):
        chosen = draw.choices(words, [9, 9, 5, 4, 3, 2, 2, 2, 3, 3, 1], k=draw.randint(0, 60) if i else 20_000)
        text = "".join(w + draw.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\r\n"]) for w in chosen)
        rows.append((i, draw.choice(["en", "de", None]), text, "clash", 7))
    return rows + rows[:5] + [(None, None, None, None, None), (900, "fr", "", None, None), (901, "en", ".,;\n", None, None)]


@pytest.mark.parametrize(("sample", "caution"), [(0.5, 0.5), (0.02, 1.0)])
def test_equals_brute_force(spark, texts, sample, caution):
    docs = spark.createDataFrame(texts, SCHEMA).repartition(3)
    found = collocations.mine(docs, min_count=12, most_words=4, top=40, sample=sample, caution=caution)
    assert sorted(map(tuple, found.collect())) == brute_force(texts, 12, 4, 40)


def test_wrong_guesses_change_no_count(spark, texts):
    rows = spark.createDataFrame([("en", bytearray((t or "").encode())) for _, _, t, *_ in texts], "lang string, text binary")
    good = collocations.propose(rows, 30, 2)
    words = {r.phrase: r for r in collocations.frequent_phrases(rows, 30, 4, good).collect()}
    for guess in (good.limit(3), good.where("false")):
        guessed = collocations.frequent_phrases(rows, 30, 4, guess)
        assert {r.phrase: r for r in guessed.collect()} == words


def test_tasks_do_not_each_send_all_phrases(spark, texts, monkeypatch):
    rows = spark.createDataFrame([("en", bytearray((t or "").encode())) for _, _, t, *_ in texts], "lang string, text binary")
    rows = rows.unionByName(rows).unionByName(rows).repartition(12)
    good, sent, by_blocks = collocations.propose(rows, 30, 3), [], collocations._by_blocks

    def watched(*args):
        made = by_blocks(*args)
        if "phrase" in made.columns:
            sent.append(made.where("words > 1").count())
        return made

    monkeypatch.setattr(collocations, "_by_blocks", watched)
    found = collocations.frequent_phrases(rows, 30, 4, good).where("words > 1").count()
    assert found > 100
    assert sum(sent) <= found


def test_no_texts(spark):
    assert collocations.mine(spark.createDataFrame([], SCHEMA)).collect() == []
