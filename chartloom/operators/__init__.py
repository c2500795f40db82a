"""DataFrame-to-DataFrame transformations, independent of the storage layer."""

Keys = str | tuple[str, ...] | list[str]


def to_key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)
