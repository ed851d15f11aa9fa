import random

import pytest
import xxhash

from devpulse.llm.simhash import near_duplicates


def fingerprint(text):
    """The definition, bit by bit."""
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join("\0" if c in " \t\n\x0b\x0c\r" else c for c in text).split("\0") if w]
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    ids = sorted(prints)
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


def test_matches_brute_force(make_docs, sample_texts):
    rng = random.Random(1)
    base = sample_texts[3][1].split()
    near = []  # a group of near copies, each with a few words changed
    for k in range(60):
        words = list(base)
        for _ in range(rng.randint(1, 3)):
            words[rng.randrange(len(words))] = f"w{rng.randint(0, 9)}"
        near.append((20_000_000 + k, " ".join(words)))
    rows = sample_texts + near
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_duplicates(make_docs(rows)).collect()}
    prints = {i: fingerprint(t) for i, t in rows}
    groups = components(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


@pytest.mark.parametrize("rows", [[], [(3, None), (4, "")], [(3, "a b c d"), (3, "a b c d"), (2, "A b  c d")]])
def test_odd_tables(make_docs, rows):
    got = near_duplicates(make_docs(rows)).collect()
    assert len(got) == len(rows) and {r["component_id"] for r in got} <= {min((i for i, _ in rows), default=0)}
