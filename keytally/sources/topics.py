"""Lists of subscribed topics."""

from __future__ import annotations

from collections.abc import Iterable


def topic_list(topics: str | Iterable[str]) -> list[str]:
    """The topics of a subscription; a plain string is one topic."""
    wanted = [topics] if isinstance(topics, str) else list(topics)
    if not wanted or any(not topic.strip() for topic in wanted):
        raise ValueError("subscribe to one or more non-blank topics")
    return wanted
