"""Where the tests find their tables."""

import os


def sf_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
