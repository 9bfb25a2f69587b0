"""Re-Pair compression of token ids: frequent pairs become rules until no pair pays for one.

A block is a run of documents.  `compress` replaces pairs of symbols that occur often in the block by
new symbols (nonterminals), round after round, so later rules are built from earlier ones.  Beside each
rule stands the number of ids that it expands to; with them `expand_range` finds and decodes any stretch
of ids without expanding what lies before it.  No rule spans the end of a document.
"""

from __future__ import annotations

import numpy as np

#: Stands for the end id behind a document, so that no pair crosses it.
END = np.uint32(0xFFFFFFFF)
#: Nonterminals are numbered from here; token ids are smaller.
FIRST_RULE = 1 << 24
#: A pair is worth a rule of two symbols and a length if it occurs this often.
LEAST = 8
_SLOTS = 1 << 17


def _hashed(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(47)


def compress(symbols: np.ndarray, least: int = LEAST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, rules, lengths): `rules[k]` is the pair that symbol FIRST_RULE + k stands for, `lengths[k]` its ids."""
    rules, lengths = [np.empty((0, 2), np.uint32)], [np.empty(0, np.uint32)]
    made = 0
    # A pair of old symbols never gets more frequent, so a round looks only at those that were frequent and at new ones.
    looked_at = np.ones(len(symbols), bool)
    while len(symbols) > 1:
        places = np.flatnonzero(looked_at[:-1])
        places = places[(symbols[places] != END) & (symbols[places + 1] != END)]
        pairs = (symbols[places].astype(np.uint64) << np.uint64(32)) | symbols[places + 1]
        found = np.sort(pairs)
        starts = np.flatnonzero(np.diff(found, prepend=~found[:1]))
        counts = np.diff(starts, append=len(found))
        keep = counts >= least
        frequent, counts = found[starts[keep]], counts[keep]
        # One pair per slot, the most frequent: a lookup is then one step, and others get their turn next round.
        order = np.argsort(counts, kind="stable")
        table = np.full(_SLOTS, -1, np.int64)
        table[_hashed(frequent[order])] = order
        chosen = np.sort(table[table >= 0])
        if not len(chosen):
            break
        frequent = frequent[chosen]
        table[:] = -1
        table[_hashed(frequent)] = np.arange(len(frequent))
        rule = table[_hashed(pairs)]
        often = np.flatnonzero(rule >= 0)
        places, pairs, rule = places[often], pairs[often], rule[often]
        looked_at[:] = False
        looked_at[places] = True
        hit = np.flatnonzero(frequent[rule] == pairs)
        at = places[hit]
        # Of pairs that overlap in a run, every other one is replaced.
        first = np.diff(at, prepend=-2) != 1
        begin = np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))
        taken = (np.arange(len(at)) - begin) % 2 == 0
        at = at[taken]
        left, right = (frequent >> np.uint64(32)).astype(np.uint32), frequent.astype(np.uint32)
        known = np.concatenate(lengths)
        size = sum(np.where(x >= FIRST_RULE, known[np.where(x >= FIRST_RULE, x - np.uint32(FIRST_RULE), 0)] if len(known) else 1, 1) for x in (left, right))
        symbols = symbols.copy()
        symbols[at] = (rule[hit[taken]] + (FIRST_RULE + made)).astype(np.uint32)
        looked_at[at] = looked_at[np.maximum(at - 1, 0)] = True
        left_over = np.ones(len(symbols), bool)
        left_over[at + 1] = False
        symbols, looked_at = symbols[left_over], looked_at[left_over]
        rules.append(np.stack([left, right], 1))
        lengths.append(size.astype(np.uint32))
        made += len(frequent)
    return symbols, np.concatenate(rules), np.concatenate(lengths)


def expanded_lengths(symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The number of ids behind each symbol."""
    out = np.ones(len(symbols), np.int64)
    made = (symbols >= FIRST_RULE) & (symbols != END)
    out[made] = lengths[symbols[made] - np.uint32(FIRST_RULE)]
    return out


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The symbols with every rule undone; END stays."""
    # Rules are few, so each is undone once; `of` is the rule that an id belongs to.
    ids, of = np.arange(len(rules), dtype=np.uint32) + np.uint32(FIRST_RULE), np.arange(len(rules))
    while (made := (ids >= FIRST_RULE) & (ids != END)).any():
        at = np.cumsum(1 + made) - 1 - made
        pair = rules[ids[made] - np.uint32(FIRST_RULE)]
        ids, of = np.repeat(ids, 1 + made), np.repeat(of, 1 + made)
        ids[at[made]], ids[at[made] + 1] = pair[:, 0], pair[:, 1]
    sizes = np.bincount(of, minlength=len(rules))
    made = np.flatnonzero((symbols >= FIRST_RULE) & (symbols != END))
    rule = symbols[made] - np.uint32(FIRST_RULE)
    times, begin = np.ones(len(symbols), np.int64), np.arange(len(symbols)) + len(ids)
    times[made], begin[made] = sizes[rule], (np.cumsum(sizes) - sizes)[rule]
    ends = np.cumsum(times)
    return np.concatenate([ids, symbols])[np.repeat(begin - ends + times, times) + np.arange(ends[-1] if len(ends) else 0)]


def expand_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, start: int, count: int) -> np.ndarray:
    """Ids `start` to `start + count` of a block, decoded from the symbols that hold them only."""
    if count <= 0 or not len(symbols):
        return np.empty(0, np.uint32)
    ends = np.cumsum(expanded_lengths(symbols, lengths))
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, start + count, "left")
    before = int(ends[first - 1]) if first else 0
    return expand(symbols[first : last + 1], rules)[start - before : start - before + count]
