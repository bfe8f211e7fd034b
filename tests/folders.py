"""Where the data folders of the tests lie."""

import os


def sf_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
