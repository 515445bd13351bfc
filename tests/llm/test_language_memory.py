"""Texts are scored in steps that keep a task's memory small."""

from revflow.llm.language_id import steps


def test_steps_hold_few_characters_and_every_text():
    texts = ["a" * 1000, ""] * 1000
    found = list(steps(texts))
    assert [i for step in found for i in step] == list(range(0, 2000, 2))
    assert max(sum(len(texts[i]) for i in step) for step in found) < 300_000
