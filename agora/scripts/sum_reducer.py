"""Summing reducer script: ``key TAB integer`` lines sorted by key in, ``key TAB sum`` out.

Equal keys arrive on consecutive lines; a change of key ends the previous sum.
Works unchanged as a combiner on locally sorted input.
"""

import sys


def main() -> None:
    out = sys.stdout.buffer
    current, total = None, 0
    for raw in sys.stdin.buffer:
        key, _, value = raw.rstrip(b"\n").rpartition(b"\t")
        if key != current:
            if current is not None:
                out.write(current + b"\t" + str(total).encode() + b"\n")
            current, total = key, 0
        total += int(value)
    if current is not None:
        out.write(current + b"\t" + str(total).encode() + b"\n")


if __name__ == "__main__":
    main()
