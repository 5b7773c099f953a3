"""Chat turns rendered as training text that can be read back exactly.

Control strings inside a text are escaped, so that no tokenizer takes them for
marks of the template.  Each turn is rendered on its own and reparsed, and the
parser must return the source turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST] ", " [/INST]", "</s>"
#: Turns that are neither the user's nor the assistant's carry their role by name.
NAMED = re.compile(r"<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>", re.S)
USER, ASSISTANT = re.compile(r"<s>\[INST\] (.*?) \[/INST\]", re.S), re.compile(r" (.*?)</s>", re.S)
#: A control string, with any number of backslashes after its first character.
CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|/?ROLE\])")
TRAINED_ROLE = "assistant"


def escape(text: str) -> str:
    """One more backslash in every control string."""
    return CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return re.sub(r"([<\[])\\(\\*)(/?s>|/?INST\]|/?ROLE\])", r"\1\2\3", text)


def _written(role: str, text: str) -> tuple[str, int]:
    """The turn as text, and where its content begins."""
    if role == "user":
        before, after = "<s>" + OPEN, CLOSE
    elif role == TRAINED_ROLE:
        before, after = " ", END
    else:
        before, after = f"<s>[ROLE]{escape(role)}[/ROLE]", END
    return before + text + after, len(before)


def parse(formatted: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) in formatted text; ValueError if it does not follow the template."""
    at = 0
    while at < len(formatted):
        if found := USER.match(formatted, at):
            yield "user", unescape(found[1])
        elif found := NAMED.match(formatted, at):
            yield unescape(found[1]), unescape(found[2])
        elif found := ASSISTANT.match(formatted, at):
            yield TRAINED_ROLE, unescape(found[1])
        else:
            raise ValueError(f"no turn at character {at}")
        at = found.end()


def _reads_back(formatted: str, role: str, text: str) -> bool:
    try:
        return list(parse(formatted)) == [(role, text)]
    except ValueError:
        return False


def render(role: str, text: str) -> tuple[str, int, int]:
    """The turn as text, and the span of its content that is trained on (empty for other roles)."""
    content = escape(text)
    formatted, start = _written(role, content)
    if not _reads_back(formatted, role, text):
        raise ValueError(f"a turn of role {role!r} cannot be read back")
    return formatted, start, start + len(content) if role == TRAINED_ROLE else start


def format_turns(turns: DataFrame, role: str = "role", text: str = "text") -> DataFrame:
    """Adds ``formatted``, ``loss_start`` and ``loss_end`` to each turn, replacing columns of these names.

    A conversation's training text is its turns' ``formatted`` in order.  The
    loss span counts characters of the turn, end exclusive.  Null roles and
    texts count as empty.
    """

    @F.pandas_udf("formatted string, loss_start int, loss_end int")
    def rendered(roles: pd.Series, texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([render(r or "", t or "") for r, t in zip(roles, texts)],
                            columns=["formatted", "loss_start", "loss_end"])

    new = "_rendered"
    with_turns = turns.withColumn(new, rendered(F.col(role), F.col(text)))
    return with_turns.withColumns({n: F.col(f"{new}.{n}") for n in ("formatted", "loss_start", "loss_end")}).drop(new)


DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _summary(state: list) -> tuple:
    return tuple(s if isinstance(s, int) else s.hexdigest() for s in state)


def read_back(formatted: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row per conversation, parsed from rendered turns: counts and digests of its turns and trained text.

    ``turns_sha256`` covers role, newline, text, newline of each turn;
    ``loss_sha256`` all text under the loss spans.  Turns are read in order as
    a stream, so a conversation of any length needs little memory.  Turns of
    equal order are read by their formatted text.  Null keys form one
    conversation.
    """
    narrow = formatted.select(key, order, "formatted", "loss_start", "loss_end")
    schema = f"`{key}` {narrow.schema[0].dataType.simpleString()}, {DIGESTS}"

    names = [key, *[c.split()[0] for c in DIGESTS.split(", ")]]

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for frame in batches:
            done = []
            keys = [None if pd.isna(k) else k for k in frame[key]]
            for conversation, text, start, end in zip(keys, frame["formatted"], frame["loss_start"], frame["loss_end"]):
                if state is None or conversation != current:
                    if state is not None:
                        done.append((current, *_summary(state)))
                    current, state = conversation, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in parse(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                trained = unescape(text[start:end])
                state[2] += len(trained)
                state[3].update(trained.encode("utf-8", "surrogatepass"))
                state[4] += len(text)
            if done:
                yield pd.DataFrame(done, columns=names, dtype=object)
        if state is not None:
            yield pd.DataFrame([(current, *_summary(state))], columns=names, dtype=object)

    in_order = narrow.repartition(F.col(key)).sortWithinPartitions(key, order, "formatted")
    return in_order.mapInPandas(digests, schema)
