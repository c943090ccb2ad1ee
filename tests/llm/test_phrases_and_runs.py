"""Runs of repeating words, collocations and shingle links against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

from quarry.llm import collocations, repetition, shingle_join

TEXTS = "doc_id long, text string, lang string, start long, key string, rank long"


def documents(spark, texts, langs=(None,)):
    """Documents with other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, langs[i % len(langs)], 1, "k", 2) for i, text in enumerate(texts)], TEXTS)


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        first = 0
        while first < len(words) - period:
            last = first
            while last < len(words) - period and words[last] == words[last + period]:
                last += 1
            length = last - first + period
            if last > first and length >= max(12, 2 * period):
                # A run of a multiple of the period is the same run.
                found.setdefault((first, length), period)
            first = last + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_match_brute_force():
    chance = random.Random(7)
    for _ in range(1500):
        words = [str(chance.randrange(chance.choice([1, 2, 3, 50]))) for _ in range(chance.randrange(70))]
        if words and chance.random() < 0.6:
            start, period = chance.randrange(len(words)), chance.randint(1, 20)
            words = [words[start + (i - start) % period] if i >= start and start + (i - start) % period < len(words) else word
                     for i, word in enumerate(words)]
        runs, collapsed = repetition._repetition("  ".join(words))
        wanted = brute_runs(words)
        assert sorted((r["start"], r["length"], r["period"]) for r in runs) == wanted
        dropped = {i for start, length, period in wanted for i in range(start + period, start + length)}
        assert collapsed == " ".join(word for i, word in enumerate(words) if i not in dropped)


def test_runs_of_odd_texts(spark):
    line = "one two three four five six seven"
    docs = documents(spark, [None, "", " \t\n", "a b " * 12, f"x {line}\n{line} {line} two y", line, "la " * 50_000])
    rows = {r.doc_id: r for r in repetition.summarize_runs(repetition.find_runs(docs)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    for i in (0, 1, 2):
        assert tuple(rows[i])[1:] == (0, None, None, None, None, empty, empty)
    assert tuple(rows[3])[1:6] == (1, 0, 12, 1, 12_000) and rows[3].collapsed_sha256 == hashlib.sha256("a b".encode()).hexdigest()
    assert tuple(rows[4])[1:6] == (1, 1, 21, 7, 3_000) and rows[4].runs_sha256 == hashlib.sha256(b"1,21,7\n").hexdigest()
    assert rows[5].n_runs == 0 and tuple(rows[6])[1:6] == (1, 0, 50_000, 1, 50_000_000)
    assert repetition.find_runs(docs.limit(0)).count() == 0


def brute_collocations(rows, support, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        phrases = {p: n for p, n in count.items() if len(p) > 1 and n >= support}
        longer = Counter()
        for p, n in phrases.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i:i + size]] = max(longer[p[i:i + size]], n)
        scored = []
        for p, n in phrases.items():
            if 100 * longer[p] < 80 * n:
                score, cut = min((2_000_000 * n // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -n, " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        found += [(lang, i, p.decode(), -n, left, right, totals[lang], -score)
                  for i, (score, n, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_collocations_match_brute_force(spark):
    chance = random.Random(3)
    words = ["New", "york", "é", "of", "the", "😀", " x", "river", "b"]
    texts = [None, "", "?!", *("".join(chance.choice(words) + chance.choice([" ", " ", "  ", "\t", " ", ". ", "\n"])
                                       for _ in range(chance.randrange(120))) for _ in range(150))]
    texts += ["in the long run we all " * 40]
    docs = documents(spark, texts, ("en", None, "de"))
    found = collocations.collocations(docs, top=60, support=10)
    assert sorted(map(tuple, found.collect())) == brute_collocations([(r.lang, r.text) for r in docs.collect()], 10, 60)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_rows_with_words_do_not_grow_with_the_tasks(spark, monkeypatch):
    # Each of 300 pairs of words occurs in 40 of 400 texts, and these are spread over 64 tasks.
    texts = [" . ".join(f"a{j} b{j}" for j in range(i % 10, 300, 10)) for i in range(400)]
    docs = documents(spark, texts).repartition(64, "doc_id")
    named, map_in_pandas = [], type(docs).mapInPandas

    def watched(self, func, schema, *args, **options):
        made = map_in_pandas(self, func, schema, *args, **options)
        if "phrase" in made.columns:
            named.append(made)
        return made

    monkeypatch.setattr(type(docs), "mapInPandas", watched)
    counts, _ = collocations.count_phrases(docs, support=30)
    assert {r.phrase: r.n for r in counts.collect()} == {w: 40 for j in range(300) for w in (f"a{j}", f"b{j}", f"a{j} b{j}")}
    assert 900 <= sum(made.count() for made in named) < 10 * 900


def test_shingle_links_match_brute_force(spark):
    chance, texts = random.Random(5), [None, "", "one two", "One  two", "three", "\t"]
    for _ in range(6):  # groups of near copies; some edits make them too different from the origin, but not from each other
        origin = [f"w{chance.randrange(400)}" for _ in range(chance.choice([8, 60, 120]))]
        for _ in range(40):
            copy = list(origin)
            for _ in range(chance.randrange(5)):
                copy[chance.randrange(len(copy))] = chance.choice(["x", "y", f"n{chance.randrange(10**6)}"])
            texts.append(" ".join(copy))
    texts += [" ".join(f"c{j}" if j < i else f"d{j}" for j in range(90)) for i in range(40)]  # neighbours are alike, the ends are not
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", (text or "").lower())
        width = min(5, len(words))
        sets.append({tuple(words[j:j + width]) for j in range(len(words) - width + 1)} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if sets[a] and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    found = shingle_join.link_documents(documents(spark, texts))
    assert sorted(map(tuple, found.collect())) == [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


def test_shingle_links_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (2, text + " end"), (None, None), (9, "else")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.component_id) for r in shingle_join.link_documents(docs).collect()), key=str)
    assert found == [(2, 2), (4, 2), (4, 2), (9, 9), (None, 2), (None, None)]
    assert shingle_join.link_documents(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_parts(monkeypatch):
    text = " ".join(f"Wort{i % 700}é" for i in range(5_000))
    whole = shingle_join.shingles(text, 5)
    monkeypatch.setattr(shingle_join, "_PART", re.compile(rb"(?s).{1,100}[^\x20\x09-\x0D]*"))
    assert (shingle_join.shingles(text, 5) == whole).all() and len(whole) == 700
