"""Word-count mapper script: one text per input line, one ``token TAB 1`` line per token.

Tokens are maximal runs of characters other than Unicode white space.  Input is
read as bytes and split on line feeds only, so a carriage return inside a text
stays part of it.
"""

import re
import sys

TOKEN = re.compile("[^\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def main() -> None:
    out = sys.stdout.buffer
    for raw in sys.stdin.buffer:
        line = raw.rstrip(b"\n").decode("utf-8")
        for token in TOKEN.findall(line):
            out.write(token.encode("utf-8") + b"\t1\n")


if __name__ == "__main__":
    main()
