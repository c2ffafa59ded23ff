"""A small synthetic dataset of edge cases: nulls, duplicates, hot keys, long chains and corrupted files."""

import gzip
import random
from datetime import date, datetime

HOT_NAME = "ACME TOOLS PTY LTD"
HOT_URL = "https://hot.example.com.au/"
NAMES = [
    *(
        None,
        "",
        " ",
        "PTY LTD",
        "Home",
        "Acme Tools",
        "ACME-TOOLS LIMITED",
        "Acme Toosl Pty. Ltd.",
        "ACME TOOLS ",
    ),
    *(
        "Welcome to Acme Tools North",
        "ACME TOOLS NORTH PTY LTD",
        "Tools by Acme",
        "Acme Tools | Café Étoile",
    ),
    *(
        "CAFÉ ÉTOILE PTY LTD",
        "Cafe Etoile",
        "BRAVO BAKERY",
        "BRAVO BAKERY BRAVO BAKERY",
        "BRAVO BAKERIES",
        "ZED",
    ),
    *(
        'QUOTE "Q", TAB\t\\ & BREAK\r\nCO',
        "首页 🌏",
        "é" * 255 + "  ",
        "🌏" * 255,
        "X" * 256,
        "word " * 300 + "Bravo Bakery",
    ),
    *(f"CHAIN {word} CO" for word in "ANT BEE CAT DOG EEL FOX GNU HEN".split()),
]
ABNS = [
    None,
    "",
    "0",
    "007",
    "51824753556",
    "51 824 753 556",
    "51824753557",
    "5182475355X",
    "1" * 19,
]
ABNS += [f"7000000{number:04d}" for number in range(24)]
URLS = [
    None,
    "",
    "no-scheme.com.au",
    "https:///x.com.au",
    "HTTP://UPPER.EXAMPLE.COM.AU/",
    "https://com.au",
]
URLS += [
    "https://example.org/?to=a.com.au",
    "https://a.example.com.au/50% off",
    "https://a.example.com.au/50% off ",
]
URLS += [
    "https://b.example.com.au/" + "p" * 240,
    "https://www.acme-tools.example.com.au:8080/ü",
    "http://zed.com.au#x",
]
URLS += [f"https://site{number % 9}.example.com.au/{number}" for number in range(30)]
INDUSTRIES = [
    None,
    None,
    None,
    "",
    " ",
    "Retail",
    " retail ",
    "Mining",
    "Arts & Media",
    "m" * 101,
    "Legal" + " " * 120,
]
STATUSES = [None, "REGD", "REGD", "DRGD", "DRGD", "regd"]
# The second entry falls in Sydney's DST gap (the hour skipped when daylight saving begins).
TIMES = [
    None,
    datetime(2023, 10, 1, 2, 30),
    datetime(2023, 1, 31, 23, 59, 59, 999999),
    datetime(2023, 6, 30, 3),
]
DAYS = [
    None,
    "31/02/2020",
    "2020-01-01",
    "1/2/2020",
    "01/01/1901",
    "31/01/2023",
    "15/03/2023",
    "30/06/2023",
    "01/10/2023",
]
