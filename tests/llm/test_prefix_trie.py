import hashlib

from tripflow.llm import prefix_trie
from tripflow.llm.prefix_trie import SpillingQueue, conversation_trie

# Chat turns made up for the test: shared openings, copies, repeated and missing turn numbers, NULLs.
TURNS = [
    *((c, t, "user" if t % 2 else "system", f"opening {t}" if t < c % 5 else f"own {c % 7} {t}", 0) for c in range(60) for t in range(c % 9 + 1)),
    *((100 + c, t, "user", f"copy {t}", 0) for c in range(30) for t in range(3)),
    (200, None, None, None, 0),
    (200, None, "user", "", 0),
    (200, 1, "user", "same place", 0),
    (200, 1, "assistant", "same place", 0),
    (200, 1, "assistant", "same place", 0),
    (-5, 3, "user", "🙂 long " * 5000, 0),
    (None, 1, "user", "no conversation", 0),
    *((300, t, "user", f"turn {t}", 0) for t in range(40)),
]


def expected(turns):
    talks = {}
    for c, t, role, text, _ in turns:
        if c is not None:
            talks.setdefault(c, []).append(((t is not None, t or 0, role or "", text or ""), (role or "", text or "")))
    nodes = {}
    for c, rows in talks.items():
        sequence = tuple(turn for _, turn in sorted(rows))
        for depth in range(len(sequence) + 1):
            nodes.setdefault(sequence[:depth], []).append((c, len(sequence)))
    found = []
    for opening, members in nodes.items():
        below = [n for n in nodes if n[: len(opening)] == opening]
        leaves = sum(not any(m[:-1] == n for m in below if m) for n in below)
        saved = sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(str(c) for c, size in sorted(members) if size == len(opening))
        parent = min(nodes[opening[:-1]])[0] if opening else None
        children = sum(len(n) == len(opening) + 1 for n in below)
        found.append((min(members)[0], len(opening), parent, len(members), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def test_trie_matches_all_sequences(spark, monkeypatch):
    """Small shards and blocks, so that paths are cut and conversations are summed up in parts."""
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, depth int")
    assert sorted(map(tuple, conversation_trie(rows).collect()), key=str) == expected(TURNS)
    for name, value in {"TURN_BLOCK": 4, "ID_BLOCK": 8, "LEAST_SHARD": 20}.items():
        monkeypatch.setattr(prefix_trie, name, value)
    assert sorted(map(tuple, conversation_trie(rows).collect()), key=str) == expected(TURNS)
    assert conversation_trie(rows.limit(0)).count() == 0


def test_queue_gives_items_in_order_across_spilled_runs():
    queue, items = SpillingQueue(7), [(i * 37 % 101, i) for i in range(300)]
    early = []
    for item in items[:150]:
        queue.push(item)
    early = [queue.pop() for _ in range(40)]
    for item in items[150:]:
        queue.push(item)
    late = []
    while queue.first():
        late.append(queue.pop())
    assert early == sorted(items[:150])[:40]
    assert late == sorted(set(items) - set(early))
