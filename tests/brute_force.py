"""Brute-force Python reference implementations of job logic that SQL cannot express."""

import re
from collections import defaultdict
from collections.abc import Hashable, Iterable
from datetime import datetime

from wreckoner.schema import TableSpec

INTEGER_BITS = {"int": 32, "bigint": 64}


def distinct(rows: Iterable[dict]) -> list[dict]:
    return list({tuple(row.items()): row for row in rows}.values())


def normalise_text(text: str | None) -> str:
    return " ".join(word for word in (text or "").upper().split(" ") if word)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if a == b or len(longer) - len(shorter) > 1:
        return False
    prefix_len = next(
        (i for i, char in enumerate(shorter) if char != longer[i]), len(shorter)
    )
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def chain_ladder(
    triangle: dict[tuple[int, int], int], as_of_month: int
) -> dict[int, float]:
    """Estimate each month's ultimate count from the (month, delay) counts at ``as_of_month``."""
    months = {month for month, _ in triangle if month <= as_of_month}

    def cumulative_count(month: int, age: int) -> int:
        return sum(triangle.get((month, delay), 0) for delay in range(age + 1))

    ultimate = {month: cumulative_count(month, as_of_month - month) for month in months}
    for age in range(1, as_of_month - min(months, default=as_of_month) + 1):
        developed = [month for month in months if as_of_month - month >= age]
        before, after = (
            sum(cumulative_count(month, lag) for month in developed)
            for lag in (age - 1, age)
        )
        ultimate.update(
            {
                month: ultimate[month] * after / before
                for month in months.difference(developed)
            }
        )
    return ultimate


def parse_csv_lines(text: str) -> list[tuple[int, str, list[str | None]]]:
    """Return the line number, raw text and parsed fields of each non-blank line."""
    lines = enumerate(text.replace("\r\n", "\n").split("\n"), start=1)
    return [
        (line_no, line, _parse_csv_fields(line))
        for line_no, line in lines
        if line.strip(" ")
    ]


def parse_csv_header(text: str) -> list[str]:
    lines = parse_csv_lines(text)
    return [(name or "").lower() for name in lines[0][2]] if lines else []


def _parse_csv_fields(line: str) -> list[str | None]:
    fields, in_quotes = [""], False
    for token in re.findall(r'\\"|.', line, re.DOTALL):
        if token == '"':
            in_quotes = not in_quotes
        elif token == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += token[-1]
    return [field or None for field in fields]


def try_cast(text: str | None, data_type: str) -> object:
    if text is None or data_type == "string":
        return text
    if data_type in INTEGER_BITS:
        limit = 2 ** (INTEGER_BITS[data_type] - 1)
        is_valid = re.fullmatch(" *[+-]?[0-9]+ *", text) and -limit <= int(text) < limit
        return int(text) if is_valid else None
    try:
        timestamp = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp if str(timestamp) == text else None


def find_unparseable_columns(raw_row: dict, types: dict[str, str]) -> list[str]:
    return [
        name
        for name in types
        if raw_row.get(name) and try_cast(raw_row[name], types[name]) is None
    ]


def load_delivered_rows(files: Iterable[dict], spec: TableSpec) -> list[dict]:
    """Return one table's distinct loadable rows, with unknown columns in ``extras``."""
    rows = []
    for file in files:
        header = parse_csv_header(file["csv_text"])
        if file["table_name"] != spec.name or not set(spec.required) <= set(header):
            continue
        for _, _, fields in parse_csv_lines(file["csv_text"])[1:]:
            raw_row = dict(zip(header, fields))
            if not find_unparseable_columns(
                raw_row, {name: spec.columns[name] for name in spec.key}
            ):
                types = spec.columns.items()
                row = {
                    name: try_cast(raw_row.pop(name, None), data_type)
                    for name, data_type in types
                }
                extras = "|".join(
                    f"{name}={raw_row[name]}"
                    for name in sorted(raw_row)
                    if raw_row[name]
                )
                rows.append({**row, "extras": extras})
    return distinct(rows)
