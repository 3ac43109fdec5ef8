"""Near-duplicate classes against a comparison of all pairs, on made-up texts."""

import random

from armazem.llm.near_duplicates import near_duplicates


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets, label = [shingle_set(t) for _, t in rows], {d: d for d, _ in rows}
    edges = [(a[0], b[0]) for i, a in enumerate(rows) for j, b in enumerate(rows[:i])
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return sorted((d, len(s), label[d], label[d] == d) for (d, _), s in zip(rows, sets))


def test_matches_all_pairs(spark):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(500)]
    rows = []
    for group in range(12):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([8, 60, 200]))]
        for _ in range(rng.choice([1, 4, 25])):
            text = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append((len(rows) + 3, " ".join(text)))
    drift = [rng.choice(vocabulary) for _ in range(120)]  # a chain: each text is near the one before only
    for _ in range(15):
        drift = drift[6:] + [rng.choice(vocabulary) for _ in range(6)]
        rows.append((len(rows) + 3, " ".join(drift)))
    rows += [(900, None), (901, " \n"), (902, "two words"), (903, "Two  WORDS"), (904, "x " * 5000), (905, "x " * 400)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([(*r, "?") for r in rows], "doc_id long, text string, digest string")
    assert sorted(map(tuple, near_duplicates(frame).collect())) == brute(rows)


def test_missing_ids_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven"
    frame = spark.createDataFrame([(None, text), (4, text), (4, text), (2, text), (None, None)], "doc_id long, text string")
    found = sorted(map(tuple, near_duplicates(frame).collect()), key=str)
    assert found == [(2, 3, 2, True), (4, 3, 2, False), (4, 3, 2, False), (None, 0, None, True), (None, 3, None, True)]
    assert near_duplicates(frame.limit(0)).count() == 0
