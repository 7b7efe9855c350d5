"""Sample rows for tests. All names, messages, verdicts and malformed records are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta

_POLARITY = {
    "scum": -1000,
    "disgusting": -1000,
    "idiot": -800,
    "stupid": -800,
    "hate": -800,
    "bad": -700,
    "loser": -400,
    "trash": -400,
    "clown": -300,
    "ok": 200,
    "thanks": 200,
    "fine": 400,
    "love": 500,
    "nice": 600,
    "good": 700,
    "schön": 700,
    "great": 800,
    "best": 1000,
}
_INTENSIFIERS = {"very": 1300, "really": 1200, "so": 1100, "slightly": 500}
_NEGATORS = ("not", "no", "never", "don't", "isn't", "can't")

WORDS = [
    *[(word, "polarity", weight) for word, weight in _POLARITY.items()],
    *[(word, "intensifier", weight) for word, weight in _INTENSIFIERS.items()],
    *[(word, "negator", -500) for word in _NEGATORS],
]

START = datetime(2024, 3, 1, tzinfo=UTC)


def at(time_of_day: str, day: int = 1) -> datetime:
    """Return a UTC datetime for the given time and day in March 2024."""
    return datetime.fromisoformat(f"2024-03-{day:02d}T{time_of_day}+00:00")


def naive_at(time_of_day: str, day: int = 1) -> datetime:
    """Return the timezone-naive equivalent of `at`, for comparison with results."""
    return at(time_of_day, day).replace(tzinfo=None)


def make_post(
    msg_id, time_of_day, message="hi", username="ann", channel="#a", arrived=None, day=1
) -> tuple:
    """Build a ``chat_posts`` row. The arrival time defaults to the event time."""
    timestamp = naive_at(time_of_day, day).isoformat()
    return (
        msg_id,
        username,
        message,
        timestamp,
        channel,
        at(arrived or time_of_day, day),
    )


def make_entry(
    entry_id, ts, score=0.0, message="hi", username="ann", channel="#a", indexed=START
):
    """Build an ``indexed_messages`` row."""
    return entry_id, username, message, ts, channel, score, indexed


def make_record(offset, message="hi", day=1, partition=0) -> tuple:
    """Build a ``topic_records`` row with a valid JSON payload."""
    payload = {
        "username": "ann",
        "message": message,
        "timestamp": naive_at("12:00", day).isoformat(),
    }
    return offset, partition, at("12:00", day), json.dumps(payload).encode()


_NAMES = ["bot"] * 6 + [
    "ann",
    "Ann",
    "bob",
    "cy",
    "dee",
    "éva",
    "ｚed",
    "😀",
    "",
    " ann",
    None,
]
_ROOMS = ["#main"] * 3 + ["#Main", "#side", "", None]
_FILLERS = [
    "the",
    "THE",
    "zork",
    "blip",
    "Ärger",
    "слово",
    "don’t",
    "é",
    "x1y",
    ":)",
    ":D",
    ":(",
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "gg",
    "gg",
    "gg",
    ": hi",
    '"q" \\ \t\x02',
    "a\r\nb c",
    "null",
]
_BAD_TIMES = [
    None,
    "",
    "soon",
    "2024-02-30T10:00:00",
    "2024-03-01T24:00:00",
    "2024-03-01T10:00:60",
    "2024-03-01 10:00:00",
    "2024-03-01T10:00",
    "2024-03-01T10:00:00Z",
    "2024-03-01T10:00:00.1234567",
    "2024-03-01T10:00:00\n",
]
_SCORES = [-1.0, -0.9, -0.75, -0.6, -0.5, -1e-30, -0.0, 0.0, 0.0, 0.125, 0.3, 0.5, 1.0]
_BAD_SCORES = [None, math.nan, -1.5, 2.0]
_EDITED_WORDS = [
    "zork",
    " BLIP ",
    "good",
    "very",
    "not",
    "bad",
    "a b",
    "x1",
    "",
    "ok\n",
    None,
]
_MALFORMED_VALUES = [
    None,
    b"",
    b" ",
    b"null",
    b"[]",
    b"7",
    b"{}",
    b'{"message":"cut',
    b"\x8b\xff\xfe",
]


class EdgeCaseChatData:
    """Generates small tables with many ties, boundary values, nulls, duplicates and hot keys."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def tables(self) -> dict[str, list[tuple]]:
        """Generate the rows of each input table in random order, keyed by table name."""
        tables = {
            "chat_events": [self._event(event_id) for event_id in range(600)],
            "chat_posts": self._with_repeats(
                [self._post(msg_id) for msg_id in range(-5, 900)]
            ),
            "topic_records": self._with_repeats(self._records()),
            "indexed_messages": [
                self._entry(entry_id) for entry_id in range(-10, 1500)
            ],
            "message_reviews": [self._review(review_id) for review_id in range(500)],
            "mood_words": WORDS,
            "word_edits": [self._edit(edit_id) for edit_id in range(150)],
            "stop_words": [("The",), ("the",), ("ok",), ("not",)],
        }
        return {
            name: self._random.sample(rows, len(rows)) for name, rows in tables.items()
        }

    def text(self) -> str | None:
        """Generate a message of mostly sentiment lexicon words, or an edge-case value."""
        if self._random.random() < 0.3:
            return self._pick(_EDGE_CASE_TEXTS)
        words = self._random.choices(
            [row[0] for row in WORDS] + _FILLERS, k=self._pick([1, 3, 9])
        )
        prefix = self._pick(["", "", f"{self._pick(_NAMES)}: "])
        return prefix + self._pick([" ", ", ", "-", "\n"]).join(words)

    def _time(self) -> datetime:
        # March 10 has a DST gap in the session time zone, and offsets from 23:50 cross midnight.
        base = at(
            self._pick(["02:30", "12:00", "23:50"]), self._pick([1, 1, 2, 8, 9, 10])
        )
        minutes = self._pick([0, 0, 1, 2, 3, 10, 10, 20, 30, 60])
        return base + timedelta(
            minutes=minutes, microseconds=self._pick([0, 0, 0, 1, -1, 500_000])
        )

    def _maybe(self, value):
        return None if self._random.random() < 0.05 else value

    def _time_text(self, event_time: datetime) -> str | None:
        if self._random.random() < 0.1:
            return self._pick(_BAD_TIMES)
        return event_time.replace(tzinfo=None).isoformat().replace(".500000", ".5")

    def _arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(minutes=self._pick([0, 0, -1, 10, 20, 3000]))

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self._random.choices(rows, k=60) + [rows[0]] * (len(rows) // 2)

    def _event(self, event_id: int) -> tuple:
        event_type = self._pick(
            ["pubmsg"] * 4 + ["PUBMSG", "join", "welcome"] + ["disconnect"] * 2
        )
        source = self._pick(["ann!u@h", "bob!u@h", "server", "a!b!c", "!u@h", "", None])
        arguments = self._pick([[self.text()]] * 4 + [[self.text(), "more"], [], None])
        collector, channel = self._pick([1, 1, 2, 3]), self._pick(["#main", "#side"])
        return (
            event_id,
            collector,
            channel,
            event_type,
            source,
            arguments,
            self._maybe(self._time()),
        )

    def _post(self, msg_id: int) -> tuple:
        event_time = self._time()
        username = self._pick(_NAMES)
        channel = self._pick(_ROOMS)
        return (
            msg_id,
            username,
            self.text(),
            self._time_text(event_time),
            channel,
            self._arrival(event_time),
        )

    def _records(self) -> list[tuple]:
        rows, offsets = [], {0: -70, 1: 0, 7: 2**22 - 50}
        for _ in range(800):
            partition = self._pick([0, 0, 1, 7])
            event_time = self._time()
            offsets[partition] += self._pick([1] * 20 + [2, 5, 64, 200, 2**23])
            rows.append(
                (
                    offsets[partition],
                    partition,
                    self._arrival(event_time),
                    self._value(event_time),
                )
            )
        return rows

    def _value(self, event_time: datetime) -> bytes | None:
        if self._random.random() < 0.1:
            return self._pick(_MALFORMED_VALUES)
        payload = {
            "username": self._pick(_NAMES),
            self._pick(["message"] * 9 + ["Message"]): self._pick(
                [self.text()] * 9 + [42, True]
            ),
            "timestamp": self._time_text(event_time),
            "channel": self._pick(_ROOMS),
            self._pick(["tags", "größe", "@v"]): self._pick(
                [None, "null", [1], {"message": "no"}]
            ),
        }
        shuffled = dict(
            self._random.sample(list(payload.items()), self._pick([4, 5, 5, 5]))
        )
        value = json.dumps(shuffled, ensure_ascii=self._pick([True, False])).encode()
        return value.replace(b"blip", b"bl\xffip")

    def _entry(self, entry_id: int) -> tuple:
        event_time = self._time()
        channel = self._pick(_ROOMS)
        username = self._pick(
            [self._pick(_NAMES)] * 4 + [f"guest{self._random.randrange(150)}"]
        )
        score = self._pick(_SCORES * 2 + _BAD_SCORES)
        return (
            entry_id,
            username,
            self.text(),
            self._maybe(event_time),
            channel,
            score,
            self._arrival(event_time),
        )

    def _review(self, review_id: int) -> tuple:
        verdict = self._pick([0, 0, 1, 1, 2, None])
        return (
            review_id,
            4 * self._random.randrange(400),
            self._maybe("mod"),
            verdict,
            self._time(),
        )

    def _edit(self, edit_id: int) -> tuple:
        word = self._pick(_EDITED_WORDS)
        action = self._pick(["put", "put", "put", "drop", "PUT", None])
        kind = self._pick(
            ["polarity", "polarity", "intensifier", "negator", "emote", None]
        )
        weight = self._pick([-1001, -1000, -500, 0, 1, 1000, 1001, None])
        return edit_id, word, action, kind, weight, at("12:00", self._pick([1, 2]))
