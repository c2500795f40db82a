"""Shared fixtures for the corpus operator tests."""

import random

import pytest


@pytest.fixture
def draw():
    return random.Random(7)
