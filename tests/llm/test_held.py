"""A worker keeps one model at a time."""

from __future__ import annotations

from reelframe.llm.held import held


def test_only_the_last_model_is_held():
    made = []
    model = lambda key: held(key, lambda: made.append(key) or [key])
    assert model("a") is model("a") and made == ["a"]
    assert model("b") == ["b"] and model("a") == ["a"] and made == ["a", "b", "a"]
