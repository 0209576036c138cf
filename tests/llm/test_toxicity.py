"""What the toxic span model learns from texts of several chains."""

from __future__ import annotations

from aerocast.llm.toxicity import CHAIN, ToxicSpans


def test_learns_from_later_words_of_clean_texts(monkeypatch):
    # All words are made up for the test.
    learned, features = [], ToxicSpans._features
    monkeypatch.setattr(ToxicSpans, "_features", lambda self, parts: learned.append(parts) or features(self, parts))
    clean = [" ".join([f"start{k}"] * CHAIN + [f"middle{k}"] * CHAIN + [f"end{k}"] * CHAIN) for k in range(40)]
    ToxicSpans([f"river zogplug {k}" for k in range(40)] + clean, [1] * 40 + [0] * 40)
    # The field is fitted first, on one chain of each clean text.
    begins = [chain[0].rstrip(b"0123456789") for chain in learned[0] if len(chain) == CHAIN]
    assert len(begins) == 40
    assert {b"start", b"middle", b"end"} == set(begins)
