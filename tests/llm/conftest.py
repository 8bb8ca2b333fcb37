import pytest

from reissue.llm import sieve


@pytest.fixture(params=[sieve.MAX_BROADCAST_KEYS, 0], ids=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with a broadcast join, then with the broadcast threshold at zero to force a shuffle join."""
    monkeypatch.setattr(sieve, "MAX_BROADCAST_KEYS", request.param)
