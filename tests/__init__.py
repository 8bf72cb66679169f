"""Library test suite. Requires the TEST_DATA_DIR environment variable."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
