"""The bike-share warehouse assembled from the operators: layers, star, reports and analytics."""
