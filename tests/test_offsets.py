import random

from tarmac.operators.offsets import find_offset_gaps
from tests.builders import messages, collect_sorted_tuples


def test_offset_gaps_match_python_reference_at_block_boundaries(spark):
    rng = random.Random(1)
    boundary_offsets = [
        boundary + delta
        for boundary in (200, 2**21, 2**42, 2**63 - 200)
        for delta in range(-200, 200)
    ]
    offsets_by_partition = {
        ("a", 0): boundary_offsets,
        ("a", 1): [offset for offset in boundary_offsets if rng.random() < 0.99],
        ("a", 2): [offset for offset in boundary_offsets if rng.random() < 0.1],
        ("b", 0): sorted({rng.getrandbits(rng.randrange(1, 64)) for _ in range(300)}),
        ("b", 1): [5],
        ("b", 2): list(range(3, 500)),
    }
    rows = [
        {"topic": topic, "partition": partition, "offset": offset}
        for (topic, partition), offsets in offsets_by_partition.items()
        for offset in offsets
    ]
    shuffled_with_duplicates = rng.sample(rows * 2, len(rows) * 2)

    assert collect_sorted_tuples(
        find_offset_gaps(messages(spark, *shuffled_with_duplicates))
    ) == [
        (
            *topic_partition,
            prev_offset + 1,
            next_offset - 1,
            next_offset - prev_offset - 1,
        )
        for topic_partition, offsets in offsets_by_partition.items()
        for prev_offset, next_offset in zip(offsets, offsets[1:])
        if next_offset - prev_offset > 1
    ]
