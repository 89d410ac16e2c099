"""Screen names and other text for blocked words and their obfuscated forms with Apache Spark."""

from namesieve.jobs.profiles import sort_profiles
from namesieve.jobs.screening import screen_files, screen_to_tagged, split_tagged
from namesieve.operators.full_leet import FullLeetScreen
from namesieve.operators.lexicon import split_terms, terms_of
from namesieve.operators.profiles import ProfileScreen
from namesieve.operators.screen import Screen, StoredScreen
from namesieve.session import build_session
from namesieve.settings import Disguises
from namesieve.sources.alphabets import leet_alphabet_from, lookalikes_from
from namesieve.sources.records import RecordLayout, read_records
from namesieve.sources.text import read_word_list

__all__ = [
    "Disguises",
    "FullLeetScreen",
    "ProfileScreen",
    "RecordLayout",
    "Screen",
    "StoredScreen",
    "build_session",
    "leet_alphabet_from",
    "lookalikes_from",
    "read_records",
    "read_word_list",
    "screen_files",
    "screen_to_tagged",
    "sort_profiles",
    "split_tagged",
    "split_terms",
    "terms_of",
]
