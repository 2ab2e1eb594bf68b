"""Known repeats: originals stay, copies are a seeded share of them, and de-duplication finds them all."""

from collections import Counter

import pytest

from tablecraft.plans import people


def test_copies_are_a_repeatable_share_of_the_originals(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        original = people.read_people(spark, folder)
        bag = Counter(map(tuple, original.collect()))
        found = Counter(map(tuple, people.people_known_repeats(spark, folder).collect()))
        kept, copies = (Counter({row[:-1]: n for row, n in found.items() if row[-1] is again}) for again in (False, True))
        assert kept == bag and not copies - bag
        assert abs(copies.total() - 0.2 * bag.total()) <= 2 * bag.total() ** 0.5
        assert Counter(map(tuple, people.add_known_repeats(original.repartition(7)).collect())) == found


def test_repeats_that_deduplication_misses_stop_the_job(spark, sf_small, monkeypatch):
    monkeypatch.setattr(people, "dedup_normalized", lambda rows: rows)
    with pytest.raises(ValueError, match="de-duplication"):
        people.people_known_repeats(spark, sf_small)
