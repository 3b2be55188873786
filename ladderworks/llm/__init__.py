"""Text preprocessing operators for language model training. The rest of the library does not depend on them.

Texts are never truncated, but each row must fit in a task's memory. Reused intermediate results are
checkpointed to `spark.checkpoint.dir`, so they survive executor loss.
"""
