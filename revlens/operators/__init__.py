"""DataFrame operators: cleaning, statistics, text, features, models, votes, topics."""
