import random

import numpy as np

from innsight.llm.suffix_groups import repeated_strings, suffix_array


def test_suffix_array_equals_sorting():
    draw = random.Random(4)
    texts = [[], [1], [2, 2, 2, 2], [3, 2, 1], [1, 2, 2, 1, 2, 2, 1, 2], [0, 5, 0, 5, 0, 0]]
    texts += [[draw.randrange(kinds) for _ in range(draw.randrange(1, 90))] for kinds in (1, 2, 3, 9) for _ in range(150)]
    texts += [t * 3 for t in texts[-80:]]
    for text in texts:
        assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(len(text)), key=lambda i: text[i:]), text


def test_repeated_strings():
    text = np.array([ord(c) for c in "abcab|xbcabc|"])
    starts = np.array([0, 1, 2, 6, 7, 8, 9])
    wanted = [sum((text[s:s + 3] == text[t:t + 3]).all() for t in starts) > 1 for s in starts]
    assert repeated_strings(text, 3, starts).tolist() == wanted and any(wanted) and not all(wanted)
