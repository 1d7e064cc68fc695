import random

import pandas as pd
import pytest
from pytest import approx

import linkrank
from linkrank.session import local_table
from tests.support import collect_as_dict, rows, vector

MATRIX = [(0, 0, 2.0), (0, 1, 3.0), (1, 0, 1.0), (1, 1, 2.0), (2, 0, 0.0), (2, 1, 0.0)]


def scalar(df) -> float:
    ((value,),) = rows(df)
    return value


def test_dense_vectors(spark):
    x = vector(spark, {0: 5, 1: 3, 2: 2})
    y = vector(spark, {0: 4, 1: 1, 2: 4})
    matrix = local_table(spark, MATRIX, "src long, dst long, weight double")
    assert collect_as_dict(linkrank.vector_matrix_product(x, matrix)) == {0: 13, 1: 21}
    assert collect_as_dict(linkrank.vector_add(x, linkrank.vector_scale(y, 2))) == {
        0: 13,
        1: 5,
        2: 10,
    }
    assert collect_as_dict(linkrank.vector_normalize(x)) == approx(
        {0: 0.5, 1: 0.3, 2: 0.2}
    )
    assert scalar(linkrank.l2_norm(x)) == approx(38**0.5)
    assert scalar(linkrank.l2_distance(x, y)) == 3
    assert rows(linkrank.transition_matrix(matrix)) == [
        (src, dst, 0.5) for src, dst, _ in MATRIX
    ]


def test_partially_overlapping_signed_vectors(spark):
    x = vector(spark, {0: -7, 1: 2})
    y = vector(spark, {1: -2, 2: 4})
    assert collect_as_dict(linkrank.vector_add(x, y)) == {0: -7, 1: 0, 2: 4}
    assert scalar(linkrank.l2_distance(x, y)) == scalar(linkrank.l2_distance(y, x)) == 9
    assert scalar(linkrank.linf_distance(x, y)) == 7
    assert scalar(linkrank.linf_norm(x)) == 7
    assert scalar(linkrank.linf_norm(x, signed=True)) == 2
