"""Feature scaling, PCA, four clustering algorithms and their evaluation metrics.

Spark scans and shuffles the users, and each task computes partial aggregates with NumPy. Only
those aggregates and the models, whose size does not grow with the data, leave the executors.

MLlib's estimators are unsuitable here: its scaler divides by n - 1, its k-means supports neither
initial centres nor multiple initializations and scans the data separately for each k, its Gaussian
mixture cannot regularize the singular covariances of binary features, and its silhouette uses
squared distances.
"""
