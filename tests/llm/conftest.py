import pytest

from sluice.llm import frames


@pytest.fixture(params=["broadcast", "salted"])
def join_plan(request, monkeypatch) -> None:
    """Run a test with broadcast joins, then with the salted joins used for large, skewed tables."""
    if request.param == "salted":
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(frames, "HOT_KEY_ROWS", 1)
