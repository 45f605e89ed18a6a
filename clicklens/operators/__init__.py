"""Table operators: each one a lazy DataFrame transformation made of Spark built-ins."""
