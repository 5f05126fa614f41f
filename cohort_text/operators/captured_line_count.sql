-- Number of captured lines, whatever they hold.
SELECT count(*)::BIGINT AS n_lines FROM feed_lines
