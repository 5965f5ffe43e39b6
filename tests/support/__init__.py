"""Test data builders, assertion helpers and pure-Python reference implementations of the jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.frames")
