"""Statistical estimates and predictions about wages and prices."""
