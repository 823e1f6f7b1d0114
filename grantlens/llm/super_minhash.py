"""SuperMinHash signatures of many sets at once.

Every element puts a rank into every slot: in an order of slots of its own, a
random fraction plus 0, 1, 2 and so on. A slot keeps the lowest. The ranks of
one element are correlated, which makes the signature more exact than one of
independent hashes. All elements of a set take their next step together, and
a set is done when no later rank could be lower than what its slots hold.
"""

from __future__ import annotations

import numpy as np

from grantlens.llm.shingles import mixed

SLOTS = 200
FRACTION = np.uint64(24)
GOLDEN = 0x9E3779B97F4A7C15
EMPTY = np.uint32(2**32 - 1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """A row of :data:`SLOTS` ranks for each set, in units of 2**-24. An empty
    set has the highest value in all slots."""
    found = np.full((len(sets), SLOTS), EMPTY, np.uint32)
    flat = found.ravel()
    elements = np.concatenate([*sets, np.zeros(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(elements), 1))
    for step in range(SLOTS):
        if not len(elements):
            break
        random = mixed(elements + np.uint64((step + 1) * GOLDEN % 2**64))
        left = np.uint64(SLOTS - step)
        pick = step + (((random & np.uint64(0xFFFFFFFF)) * left) >> np.uint64(32)).astype(np.int64)
        row = np.arange(len(elements))
        slot = order[row, pick].astype(np.int64)
        order[row, pick] = order[:, step]
        rank = (np.uint64(step) << FRACTION) + (random >> np.uint64(40))
        np.minimum.at(flat, owner * SLOTS + slot, rank.astype(np.uint32))
        open_sets = found.max(1) >= ((step + 1) << int(FRACTION))
        if not open_sets.all():
            stays = open_sets[owner]
            if not stays.all():
                elements, owner, order = elements[stays], owner[stays], order[stays]
    return found


def band_keys(found: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each run of ``rows`` slots."""
    bands = found.reshape(len(found), -1, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        keys = mixed(keys * np.uint64(GOLDEN) + bands[:, :, i])
    return keys
