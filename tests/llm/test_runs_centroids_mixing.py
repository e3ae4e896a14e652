"""Periodic runs, centroid clustering and source mixing against brute force, on small rows made for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random

import numpy as np
import pytest

from gridlens.llm import centroids, mixing, periodic_runs


def lyndon_by_force(letters: list[int]) -> list[int]:
    is_lyndon = lambda word: all(word < word[k:] for k in range(1, len(word)))
    ends = range(1, len(letters) + 1)
    return [max(end - i for end in ends if end > i and is_lyndon(letters[i:end])) for i in range(len(letters))]


def runs_by_force(words: list, min_length: int, min_copies: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // min_copies + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        for equal, group in itertools.groupby(range(len(same)), key=same.__getitem__):
            group = list(group)
            start, length = group[0], len(group) + period
            smaller = any(all(words[i] == words[i + q] for i in range(start, start + length - q)) for q in range(1, period))
            if equal and length >= max(min_length, min_copies * period) and not smaller:
                found.append((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive_words(draw: random.Random) -> list[int]:
    words = [draw.randrange(draw.choice([1, 2, 3, 6])) for _ in range(draw.randrange(60))]
    for _ in range(draw.randrange(3) if words else 0):
        start, period = draw.randrange(len(words)), draw.randrange(1, 8)
        for i in range(start, min(len(words), start + period * draw.randrange(2, 7))):
            words[i] = words[start + (i - start) % period]
    return words


def test_lyndon_words_match_brute_force():
    draw = random.Random(1)
    for _ in range(300):
        letters = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(25))]
        assert periodic_runs.longest_lyndon_words(letters) == lyndon_by_force(letters)


@pytest.mark.parametrize("min_length, min_copies", [(6, 4), (2, 2), (3, 3)])
def test_runs_match_brute_force(min_length, min_copies):
    draw = random.Random(2)
    for _ in range(400):
        words = repetitive_words(draw)
        numbers = np.array([words.index(word) for word in words], np.int64)
        found = [tuple(run) for run in periodic_runs.find_runs(numbers, min_length, min_copies).tolist()]
        assert found == runs_by_force(words, min_length, min_copies)


def test_runs_of_odd_rows(spark):
    texts = [None, "", " \n ", "one", "say it " * 40_000, "x a b a b a b a b a y\tz", "no no no no no no yes yes yes yes yes yes"]
    rows = [(i, text, 1, "clash") for i, text in enumerate(texts)] + [(5, texts[5], 1, None), (None, "é é é é é é", 1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, collapsed string")
    found = periodic_runs.periodic_runs(docs).collect()
    by_id = {row.doc_id: row for row in found}
    assert len(found) == len(rows)
    assert [by_id[i].collapsed for i in range(7)] == ["", "", "", "one", "say it", "x a b y z", "no yes"]
    assert by_id[4].strongest == (0, 80_000, 2) and by_id[5].runs == [(1, 9, 2)] and by_id[3].strongest is None
    assert by_id[6].strongest == (0, 6, 1) and by_id[None].collapsed == "é"
    assert periodic_runs.periodic_runs(docs.limit(0)).count() == 0


def clusters_by_force(vectors: dict[int, list[int]], clusters: int, rounds: int) -> dict[int, tuple[int, int]]:
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in order[:clusters]]
    near = lambda v: min((sum((x - c) ** 2 for x, c in zip(v, centre)), k) for k, centre in enumerate(centres))
    for _ in range(rounds):
        groups = [[v for v in vectors.values() if near(v)[1] == k] for k in range(len(centres))]
        centres = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return {i: near(v) for i, v in vectors.items()}


def test_clusters_match_brute_force(spark):
    draw = random.Random(3)
    rows = [(i, [draw.choice([-1.5, 0.0, 0.7]) + draw.gauss(0, 0.2) for _ in range(4)], "clash") for i in range(60)]
    rows += [(i, rows[0][1], "clash") for i in range(60, 75)]
    odd = [(90, None, None), (91, [1.0], None), (92, [1.0, None, 1.0, 1.0], None), (93, [math.nan] * 4, None), (94, [math.inf] * 4, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, vector string")
    found, centres = centroids.cluster_vectors(table, clusters=7, rounds=3, dimensions=4)
    expected = clusters_by_force({i: [math.floor(256 * x) for x in v] for i, v, _ in rows}, 7, 3)
    assert {row.id: (row.distance, row.cluster) for row in found.collect()} == expected
    assert len(centres) == 7
    few, centres = centroids.cluster_vectors(table.where("vec_id < 3"), dimensions=4)
    assert few.count() == len(centres) == 3
    none, centres = centroids.cluster_vectors(table.limit(0), dimensions=4)
    assert none.count() == 0 and centres == []


def test_budget_is_filled_as_well_as_any_choice_can():
    draw = random.Random(4)
    for _ in range(300):
        lengths = draw.sample(range(1, 40), draw.randrange(1, 5))
        counts = [draw.randrange(1, 4) for _ in lengths]
        budget = draw.randrange(sum(a * b for a, b in zip(lengths, counts)) + 1)
        taken = mixing.fill_budget(np.array(lengths), np.array(counts), budget, exact_words=1000)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        start = [c * budget // sum(a * b for a, b in zip(lengths, counts)) for c in counts]
        choices = itertools.product(*(range(s, c + 1) for s, c in zip(start, counts)))
        best = min(abs(budget - sum(n * a for n, a in zip(choice, lengths))) for choice in choices)
        assert abs(budget - int(taken @ np.array(lengths))) == best


def targets_by_force(sizes: list[int]) -> list[float]:
    weights, held = [(5, 2, 1)[i % 3] for i in range(len(sizes))], set()
    while True:
        free = sum(w for i, w in enumerate(weights) if i not in held)
        rest = sum(sizes) - sum(3 * sizes[i] for i in held)
        targets = [3 * s if i in held else rest * weights[i] / free for i, s in enumerate(sizes)]
        above = {i for i, s in enumerate(sizes) if i not in held and targets[i] > 3 * s}
        if not above:
            return targets
        held |= above


def test_targets_are_reshared_until_none_is_above_its_limit(spark):
    draw = random.Random(5)
    for sizes in ([9, 1, 1, 900, 2, 40], [7], [1, 1, 1000], [draw.randrange(1, 10**6) for _ in range(20)]):
        rows = spark.createDataFrame([(f"0{i:03}", size) for i, size in enumerate(sizes)], "key string, source_size long")
        found = [row.target for row in mixing.source_targets(rows).orderBy("key").collect()]
        assert found == pytest.approx(targets_by_force(sizes))


def test_mix_reaches_its_targets_and_is_repeatable(spark):
    draw = random.Random(6)
    rows = [(i, " word" * draw.randrange(1, 50), draw.choice(["a", "b", "é", None]), "clash") for i in range(400)]
    rows += [(1000, None, "a", None), (1001, "", None, None), (1002, "w" * 30_000, "b", None), (None, "no id", "a", None), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mixed = mixing.mix_sources(docs)
    found = mixed.collect()
    again = mixing.mix_sources(docs.repartition(5, "text")).collect()
    plain = lambda rows: sorted(map(repr, rows))
    assert plain(found) == plain(again) and len(found) == len(rows)
    assert all(0 <= row.copies <= 3 for row in found)
    for source in ("a", "b", "é", None):
        mine = [row for row in found if row.source == source]
        assert {row.source_size for row in mine} == {sum(row.size for row in mine)}
        assert abs(sum(row.size * row.copies for row in mine) - mine[0].target) <= 1
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    assert {row.copies for row in mixing.mix_sources(docs.where("doc_id = 1001")).collect()} == {0}
