"""Test that session helpers preserve the user's Spark configuration."""

from doorplate.session import short_lived_shuffles

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_shuffle_cleanup_is_scoped_to_context_and_respects_explicit_config(
    spark, session_settings
):
    with short_lived_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
    session_settings({SHUFFLE_CLEANUP_KEY: "false"})
    with short_lived_shuffles(spark):
        assert spark.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
    assert spark.conf.get(SHUFFLE_CLEANUP_KEY, None) == "false"
