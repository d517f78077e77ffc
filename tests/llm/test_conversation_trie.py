"""The prefix tree against one built in memory (the turns are made up for the test)."""

import hashlib
import random
from collections import defaultdict

from portmeter.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def tree_in_memory(conversations):
    members, children, ends, totals = defaultdict(list), defaultdict(set), defaultdict(list), {}
    for conv in sorted(conversations):
        path = ()
        members[path].append(conv)
        for step in conversations[conv]:
            children[path].add(path + (step,))
            path += (step,)
            members[path].append(conv)
        ends[path].append(conv)
    for path in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        totals[path] = (sum(leaves for leaves, _ in below) or 1, own + sum(saved for _, saved in below))
    return {
        (
            members[p][0], len(p), members[p[:-1]][0] if p else None, len(members[p]), len(children[p]), *totals[p],
            hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest(),
        )
        for p in members
    }


def made_up(rng, n):
    steps = [("user", "hi"), ("bot", "hello é"), ("user", ""), ("", "x" * 50)]
    return {c: [rng.choice(steps) for _ in range(rng.choice([1, 2, 3, 5, 8, 30]))] for c in range(n)} | {500 + c: [steps[0]] * 25 for c in range(40)}


def test_tree_equals_one_built_in_memory(spark):
    rng = random.Random(3)
    conversations = made_up(rng, 120)
    rows = [(c, i, role or None, text or None, "extra") for c, steps in conversations.items() for i, (role, text) in enumerate(steps)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 0, "user", "belongs to none", None)], SCHEMA).repartition(5)
    conversations[900] = []
    named = spark.createDataFrame([(900,), (900,), (3,), (None,)], "conv_id long")
    want = tree_in_memory(conversations)
    for shards, most_messages in ((1000, 10), (3, 10), (3, 200_000)):
        got = conversation_trie.prefix_tree(turns, named, shards, most_messages).collect()
        assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_odd_turns(spark):
    rows = [(1, 2, "user", "b", ""), (1, None, "user", "a", ""), (1, 2, "user", "b", ""), (2, None, "user", "a", "")]
    got = {(r.conv_id, r.depth): r for r in conversation_trie.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {(1, 0), (1, 1), (1, 2), (1, 3)} and got[1, 1].n_convs == 2 and got[1, 0].saved_tokens == 1
    assert conversation_trie.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_returns_messages_in_order_after_spilling():
    queue, rng = conversation_trie.MessageQueue(most=20), random.Random(5)
    messages = [(-rng.randrange(9), rng.randrange(5), i) for i in range(1000)]
    for m in messages:
        queue.push(m)
    addresses = sorted({m[:2] for m in messages})
    assert [m for a in addresses for m in queue.take(a)] == sorted(messages) and queue.n_runs > 10
