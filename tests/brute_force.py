"""Slow and obvious versions of what the library computes, to compare it with."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import groupby

Pairs = list[tuple[int, float]]


def average_precision(pairs: Pairs) -> float:
    """Of (label, score) pairs."""
    n_accepts = sum(label for label, _ in pairs)
    tp = 0
    seen = 0
    total = 0.0
    for _, tied in groupby(
        sorted(pairs, key=lambda pair: -pair[1]), key=lambda pair: pair[1]
    ):
        labels = [label for label, _ in tied]
        tp, seen = tp + sum(labels), seen + len(labels)
        total += sum(labels) * tp / seen
    return total / n_accepts if n_accepts else 0.0


def log_loss(pairs: Pairs) -> float:
    return -sum(
        math.log(min(max(p if label else 1 - p, 1e-15), 1 - 1e-15))
        for label, p in pairs
    ) / len(pairs)


def accept_share(pairs: Pairs) -> float:
    return sum(label for label, _ in pairs) / len(pairs)


def constant_log_loss(pairs: Pairs) -> float:
    share = accept_share(pairs)
    return log_loss([(label, share) for label, _ in pairs])


def isotonic_steps(pairs: Pairs) -> list[tuple[float, float, int, int]]:
    """(lowest score, highest score, rows, accepted rows): repeatedly the longest prefix with the lowest mean."""
    by_score = groupby(
        sorted(pairs, key=lambda pair: pair[1]), key=lambda pair: pair[1]
    )
    points = [(score, [label for label, _ in tied]) for score, tied in by_score]
    steps = []
    while points:
        prefixes, n, accepts = [], 0, 0
        for length, (_, labels) in enumerate(points, 1):
            n = n + len(labels)
            accepts = accepts + sum(labels)
            prefixes.append((Fraction(accepts, n), -length, n, accepts))
        _, negated_length, n, accepts = min(prefixes)
        steps.append((points[0][0], points[-negated_length - 1][0], n, accepts))
        points = points[-negated_length:]
    return steps


def margin(model, inputs: list[float | None]) -> float:
    """A model's margin for one input vector, one node at a time."""
    total = model.base_margin
    for tree in model.trees:
        node = tree[0]
        while node["input_no"] >= 0:
            value = inputs[node["input_no"]]
            goes_left = (
                node["missing_left"] if value is None else value < node["threshold"]
            )
            node = tree[node["left_no"] if goes_left else node["right_no"]]
        total += float(node["leaf_value"])
    return total


def sigmoid(value: float) -> float:
    return 0.5 + 0.5 * math.tanh(value / 2)


def read_upload(file_bytes: bytes | None) -> tuple[str, list[list[str]] | None]:
    """An upload's verdict and, if it is 'ok', its header and records, one character at a time."""
    if file_bytes is None:
        return "no_file", None
    try:
        text = file_bytes.decode("utf-8").removeprefix("﻿")
    except UnicodeDecodeError:
        return "not_utf8", None
    records = []
    fields = [""]
    line = ""
    state = "start"
    for char in text.replace("\r\n", "\n").replace("\r", "\n").replace("=", ",") + "\n":
        line += char
        if state == "quoted":
            state, fields[-1] = (
                ("closed", fields[-1]) if char == '"' else (state, fields[-1] + char)
            )
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char == "\n":
            records += [fields] if line[:-1].strip(" \t") else []
            fields, line, state = [""], "", "start"
        else:
            state, fields[-1] = "plain", fields[-1] + char
    if state == "quoted":
        return "open_quote", None
    if not records:
        return "empty", None
    if "channel_id" not in records[0]:
        return "no_channel_id", None
    if max(map(len, records)) > len(records[0]):
        return "too_many_fields", None
    return "ok", records
