import hashlib
import random

import numpy as np
import pytest

from tests.llm.documents import TEXTS, frame
from tripflow.llm import exact_dedup, near_duplicates, repeated_strings

WHITE = str.maketrans("", "", " \t\n\x0b\x0c\r")


def test_exact_duplicates_match_a_plain_grouping(spark):
    groups = {}
    for doc_id, text in TEXTS:
        groups.setdefault((text or "").translate(WHITE), []).append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    expected = []
    for doc_id, text in TEXTS:
        plain = (text or "").translate(WHITE)
        keep = min(groups[plain])[-1]
        expected.append((doc_id, keep, len(groups[plain]), keep == doc_id, hashlib.sha256(plain.encode()).hexdigest()))
    assert sorted(map(tuple, exact_dedup.duplicate_report(frame(spark)).collect()), key=str) == sorted(expected, key=str)
    assert exact_dedup.duplicate_report(frame(spark, [])).count() == 0


def edited(words, times, seed):
    words, at = list(words), random.Random(seed)
    for _ in range(times):
        words[at.randrange(len(words))] = f"edit{at.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("task_bucket, block_shingles", [(4096, 1_000_000), (60, 5000)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, task_bucket, block_shingles):
    """Groups of copies edited lightly and heavily, one of them larger than a bucket; also with
    buckets that don't fit into a task and with classes dealt to several blocks."""
    monkeypatch.setattr(near_duplicates, "TASK_BUCKET", task_bucket)
    monkeypatch.setattr(near_duplicates, "CLASS_BLOCK_SHINGLES", block_shingles)
    base = [[f"w{g}x{i}" for i in range(150)] for g in range(3)]
    texts = [edited(base[0], k % 4, k) for k in range(120)] + [edited(base[1], k, k) for k in range(12)] + [edited(base[2], 2, k) for k in range(3)]
    rows = [(5000 + i, t) for i, t in enumerate(texts)] + TEXTS
    sets = [set(near_duplicates.shingle_set(t).tolist()) for _, t in rows]
    links = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    got = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert sorted((str(r.id), r.n_links) for r in got) == sorted((str(rows[i][0]), len(n)) for i, n in enumerate(links))
    classes = {r.id: r.class_id for r in got}
    for i, linked in enumerate(links):
        assert all(classes[rows[j][0]] == classes[rows[i][0]] for j in linked)
    assert classes[5000] != classes[5120] != classes[5132]
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


@pytest.mark.parametrize("task_bucket", [4096, 100])
def test_runs_are_added_for_texts_made_of_shared_passages(spark, monkeypatch, task_bucket):
    """Every passage is in many texts, so paths are split often, and more runs are needed than the
    first few. Small buckets stand in for the depth that a large corpus reaches."""
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 3)
    monkeypatch.setattr(near_duplicates, "RUNS", 3)
    monkeypatch.setattr(near_duplicates, "TASK_BUCKET", task_bucket)
    at = random.Random(7)
    passages = [[f"p{p}w{i}" for i in range(20)] for p in range(160)]
    rows = []
    for pair in range(500):
        words = sum(at.sample(passages, 40), [])
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[: len(words) * 81 // 100]))]
    linked = near_duplicates.near_duplicates(frame(spark, rows)).where("n_links > 0").count()
    assert linked >= 0.99 * len(rows)


def test_runs_grow_with_the_depth():
    assert [near_duplicates.runs_needed(d) for d in (1, 5, 6, 9)] == [10, 10, 13, 18]
    assert all(near_duplicates.miss_chance(d, near_duplicates.runs_needed(d)) < 0.01 for d in range(1, 20))


def plain_removal(rows):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        spans = sum(1 for k in range(len(gone)) if gone[k] and not (k and gone[k - 1]))
        out.append((doc_id, len(data), sum(gone), spans, kept))
    return out


@pytest.mark.parametrize("large_group", [4096, 3])
def test_repeated_strings_match_a_plain_search(spark, monkeypatch, large_group):
    """Passages of 99 to 400 bytes shared at random places, also with every group taken as large."""
    monkeypatch.setattr(repeated_strings, "LARGE_GROUP", large_group)
    at = random.Random(5)
    letters = "abcdefghijklmnop é"
    passages = ["".join(at.choices(letters, k=n)) for n in (70, 99, 100, 101, 180, 400)]
    rows = [(i, "".join("".join(at.choices(letters, k=at.randrange(150))) + at.choice(passages) for _ in range(at.randrange(5)))) for i in range(80)]
    rows += [(200, "ab" * 300), (201, "ab" * 300), (202, None), (203, ""), (204, "x" * 99), (None, passages[-1])]
    got = repeated_strings.remove_repeats(frame(spark, rows)).collect()
    assert sorted(((r.id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == sorted(plain_removal(rows), key=str)


def test_intervals_are_equal_prefixes():
    at = np.random.default_rng(3)
    part = at.integers(0, 4, 300, dtype=np.uint8)
    octets = np.concatenate([part, at.integers(0, 4, 200, dtype=np.uint8), part, np.zeros(250, dtype=np.uint8)])
    order, interval = repeated_strings.equal_prefixes(octets)
    around = np.concatenate([octets, octets]).tobytes()
    prefixes = [around[p : p + 100] for p in order]
    assert all((a == b) == (x == y) for a, b, x, y in zip(prefixes, prefixes[1:], interval, interval[1:]))
    assert len(set(prefixes)) == interval[-1] + 1


def test_no_documents_to_cut(spark):
    assert repeated_strings.remove_repeats(frame(spark, [])).count() == 0
