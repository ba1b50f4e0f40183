"""Guards on the package itself: self-contained imports and non-destructive writes."""

import pathlib
import re

ROOT = pathlib.Path(__file__).resolve().parents[1]


def _sources(folder):
    return [p for p in (ROOT / folder).rglob("*.py")]


def test_library_and_tests_do_not_import_check_or_entry_modules():
    for path in _sources("tickwise") + _sources("tests"):
        text = path.read_text()
        assert not re.search(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", text, re.M), path


def test_library_file_writes_never_overwrite():
    for path in _sources("tickwise"):
        text = path.read_text()
        for match in re.finditer(r'mode\("overwrite"\)', text):
            before = text[max(0, match.start() - 300):match.start()]
            assert 'format("jdbc")' in before, f"{path}: file write in overwrite mode"
