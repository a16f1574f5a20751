"""Estimate rating biases to separate product quality from reviewer leniency.

A rating is modelled as the global mean plus a user bias plus a product bias. L2 regularization
shrinks biases with few ratings towards 0. Given the product biases, each user bias has a closed
form. The remaining linear system over the products is solved with the preconditioned conjugate
gradient method. This takes about ten passes over the edges, whereas alternating least squares
would take several times as many.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from truestars.columns import PRODUCT, USER
from truestars.graph.links import ReviewGraph, union_nodes
from truestars.sources.workspace import stage


def fit_rating_biases(
    reviews: DataFrame,
    reg_param: float = 5.0,
    tolerance: float = 1e-8,
    max_iterations: int = 500,
) -> DataFrame:
    """Return the rating count, mean rating and global mean plus bias for each user and product."""
    if reg_param <= 0:
        raise ValueError("without a positive penalty the biases are not unique")
    graph = ReviewGraph.of_ratings(reviews)
    ratings = col("ratings")
    count = F.sum("ratings")
    weight = count + reg_param
    global_mean = graph.links.agg(zeroifnull(F.sum("stars") / count)).first()[0]

    def sum_residuals(other_bias: Column) -> Column:
        """Sum the ratings after subtracting the global mean and the other side's biases."""
        return F.sum(col("stars") - ratings * (global_mean + other_bias))

    def solve_side(node_column: str, other_biases: DataFrame) -> DataFrame:
        summary = {"rating_count": count, "avg_rating": F.sum("stars") / count}
        return graph.gather(
            node_column,
            other_biases,
            **summary,
            bias=sum_residuals(col("bias")) / weight,
        )

    with graph.pinned():
        users = graph.links.groupBy(USER).agg(
            (sum_residuals(lit(0.0)) / weight).alias("bias")
        )
        initial_state = graph.gather(
            PRODUCT, users, weight=weight, residual=sum_residuals(col("bias"))
        )
        users = stage(
            solve_side(
                USER,
                _solve_product_biases(
                    graph, initial_state, reg_param, tolerance, max_iterations
                ),
            )
        )
    nodes = union_nodes(users, solve_side(PRODUCT, users))
    return nodes.withColumn("adjusted_rating", global_mean + col("bias")).drop("bias")


def _solve_product_biases(
    graph: ReviewGraph,
    initial_state: DataFrame,
    reg_param: float,
    tolerance: float,
    max_iterations: int,
) -> DataFrame:
    """Solve for each product's `bias`, given its `residual` at bias 0 and diagonal `weight`."""
    ratings = col("ratings")
    weight = col("weight")
    residual = col("residual")
    direction = col("direction")
    response = col("response")
    state = stage(
        initial_state.withColumns({"bias": lit(0.0), "direction": residual / weight})
    )
    for _ in range(max_iterations):
        user_adjustment = F.sum(ratings * direction) / (F.sum(ratings) + reg_param)
        users = graph.gather(
            USER, state.select(PRODUCT, "direction"), absorbed=user_adjustment
        )
        coupling_terms = graph.gather(
            PRODUCT, users, echo=F.sum(ratings * col("absorbed"))
        )
        matvec = weight * direction - col("echo")
        state = stage(
            state.join(coupling_terms, PRODUCT).withColumn("response", matvec)
        )
        error, norm, curvature, cross_term, response_norm = state.agg(
            F.max(F.abs(residual) / weight),
            F.sum(residual * residual / weight),
            F.sum(direction * response),
            F.sum(residual * response / weight),
            F.sum(response * response / weight),
        ).first()
        if not error:
            return state.select(PRODUCT, "bias")

        # Derive the next residual norm from the sums above to avoid another pass.
        alpha = norm / curvature
        beta = (norm - 2 * alpha * cross_term + alpha * alpha * response_norm) / norm
        next_residual = residual - alpha * response
        state = state.select(
            PRODUCT,
            weight,
            next_residual.alias("residual"),
            (col("bias") + alpha * direction).alias("bias"),
            (next_residual / weight + beta * direction).alias("direction"),
        )
        if error <= tolerance:
            return state.select(PRODUCT, "bias")
    raise RuntimeError(f"the biases did not settle within {max_iterations} iterations")
