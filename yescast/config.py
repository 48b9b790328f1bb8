"""Load job configuration from TOML. Keys map to config dataclass fields; omitted fields keep their defaults."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from pathlib import Path
from types import NoneType, UnionType
from typing import TypeVar, get_args, get_origin, get_type_hints

T = TypeVar("T")

# TOML has no null, so this sentinel represents None in optional integer fields.
NONE = "none"


def load_config(config_class: type[T], path: Path | str) -> T:
    """Load a TOML file into a config dataclass, rejecting unknown keys, missing required keys and wrong types."""
    with open(path, "rb") as file:
        return _convert(config_class, tomllib.load(file), Path(path).name)


def _convert(expected_type, value, key_path: str):
    origin = get_origin(expected_type)
    type_args = get_args(expected_type)
    if origin is UnionType:
        (inner_type,) = set(type_args) - {NoneType}
        return (
            None
            if inner_type is int and value == NONE
            else _convert(inner_type, value, key_path)
        )
    if is_dataclass(expected_type) and isinstance(value, dict):
        return _convert_section(expected_type, value, key_path)
    if origin is Mapping and isinstance(value, dict):
        return {
            key: _convert(type_args[1], item, f"{key_path}: {key}")
            for key, item in value.items()
        }
    if origin is Sequence and isinstance(value, list):
        return tuple(_convert(type_args[0], item, key_path) for item in value)
    if type(value) is expected_type or (expected_type is float and type(value) is int):
        return value
    raise ValueError(
        f"{key_path} must be a {expected_type.__name__}, not a {type(value).__name__}"
    )


def _convert_section(config_class: type[T], section: dict, key_path: str) -> T:
    field_types = get_type_hints(config_class)
    if unknown_keys := sorted(section.keys() - field_types.keys()):
        raise ValueError(
            f"{key_path} has no setting {', '.join(unknown_keys)}; it has {', '.join(field_types)}"
        )
    values = {
        name: _convert(field_types[name], value, f"{key_path}: {name}")
        for name, value in section.items()
    }
    try:
        return config_class(**values)
    except TypeError as error:
        raise ValueError(f"{key_path} is incomplete: {error}") from error
