"""Test data builders and slow but simple reference implementations of the library's logic."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
