import pytest

from sitelink.llm import prefilter
from tests.helpers import tuples


@pytest.mark.parametrize(
    "n_bits, most_doubtful", [(1 << 26, 110), (128, 1000)], ids=["roomy", "overfull"]
)
def test_prefilter_has_no_false_negatives(spark, monkeypatch, n_bits, most_doubtful):
    monkeypatch.setattr(prefilter, "FILTER_BITS", n_bits)
    maybe_present, absent = map(
        tuples,
        prefilter.split_by_presence(
            spark.range(1000), spark.range(0, 1000, 10), ["id"]
        ),
    )
    assert sorted(maybe_present + absent) == list(zip(range(1000)))
    assert all(key % 10 for (key,) in absent) and len(maybe_present) <= most_doubtful
