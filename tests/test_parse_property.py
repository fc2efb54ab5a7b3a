"""The Spark parser against a plain-Python statement of the line rule, on
random lines built from the characters that matter."""

import random

from clickflow import schemas
from clickflow.operators import parse

INT64 = (-(2 ** 63), 2 ** 63 - 1)


def expected(line: str):
    """The rule: drop one line terminator, then trailing tabs; exactly seven
    tab fields; field 0 an optional sign and digits in the 64-bit range."""
    for end in ("\r\n", "\n", "\r"):
        if line.endswith(end):
            line = line[: -len(end)]
            break
    fields = line.rstrip("\t").split("\t")
    if len(fields) != 7:
        return None
    f0 = fields[0]
    digits = f0[1:] if f0[:1] in ("+", "-") else f0
    if not digits or not all("0" <= c <= "9" for c in digits):
        return None
    value = int(f0)
    if not INT64[0] <= value <= INT64[1]:
        return None
    return (value, fields[4], fields[5], fields[6])


# Made-up line pieces for the test: tabs, line breaks, signs, digits, spaces and non-ASCII text.
PIECES = ["\t", "\r", "\n", "+", "-", " ", "0", "7", "9", "a", "é", "中", "x"]
ENDINGS = ["", "\n", "\r\n", "\r", "\t", "\t\n", "\n\n", "\t\t"]


def random_lines(n: int, seed: int = 7) -> list[str]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        if rnd.random() < 0.2:
            out.append("".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 30))))
            continue
        first = rnd.choice([str(rnd.randint(-(2 ** 64), 2 ** 64)), str(rnd.randint(-10 ** 13, 10 ** 13)),
                            "+" + str(rnd.randint(0, 10 ** 6)), " 5", "5 ", "", "1.5", "x1"])
        rest = ["".join(rnd.choice(PIECES[3:]) for _ in range(rnd.randint(0, 4)))
                for _ in range(rnd.choice([5, 6, 6, 6, 7]))]
        if rnd.random() < 0.15:
            rest[rnd.randrange(len(rest))] += rnd.choice(["\t", "\r", "\n"])
        out.append("\t".join([first, *rest]) + rnd.choice(ENDINGS))
    return out


def test_parser_matches_the_rule(spark):
    sample = random_lines(3000)
    want = {i: e for i, e in ((i, expected(s)) for i, s in enumerate(sample)) if e is not None}
    assert 300 < len(want) < len(sample) - 300
    rows = [(None, bytearray(s.encode("utf-8")), "t", 0, i, None, 0) for i, s in enumerate(sample)]
    parsed = parse.parse_messages(spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA))
    got = {r["offset"]: (r["ts_ms"], r["visitor"], r["page"], r["product"]) for r in parsed.collect()}
    assert got == want
