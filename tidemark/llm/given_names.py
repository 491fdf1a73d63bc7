"""Given names by script and gender; gender ``n`` holds names that any person may have.

Each name stands in one group only.  Names that are mostly a month, a country or state, or a common
verb (May, Georgia, Will) are left out: they would take the word after them for a family name.
"""

GIVEN = {
    ("latin", "f"): """
        Abigail Ada Adela Adele Adelina Adriana Agata Agatha Agnes Agnieszka Aicha Aida Aisha
        Aishwarya Alana Alba Alejandra Aleksandra Alessandra Alessia Alexandra Alice Alicia Alina
        Alison Allison Alma Amalia Amanda Amara Amber Amelia Amelie Amina Amira Amy Ana Anastasia
        Andrea Angela Angelica Angelina Anita Anja Anjali Ann Anna Annabelle Anne Annette Annika
        Antonia Anya Arlene Ashley Asma Astrid Audrey Aurora Ava Ayesha Ayşe Barbara Beata Beatrice
        Beatriz Becky Belinda Bernadette Bertha Beth Bethany Betty Beverly Bianca Birgit Bonnie
        Brenda Bridget Brigitte Britney Brittany Camila Camilla Camille Candice Carla Carlotta
        Carmen Carol Carole Caroline Carolyn Carrie Cassandra Catarina Catherine Cathy Cecilia
        Céline Chantal Charlene Charlotte Chelsea Cheryl Chiara Chioma Chloe Christina Christine
        Cindy Claire Clara Clarissa Claudia Colleen Connie Constance Consuelo Cora Corinne Cornelia
        Courtney Cristina Cynthia Dagmar Daisy Daniela Danielle Daphne Deborah Debra Deepika
        Delphine Denise Diana Diane Dina Dolores Dominika Donna Dora Doreen Doris Dorothy Ebony
        Edith Edna Eileen Elaine Eleanor Elena Eleni Elif Elisa Elisabeth Élise Eliza Elizabeth Ella
        Ellen Elsa Elsie Elvira Emilia Emily Emma Erica Erika Erin Esmeralda Esperanza Estelle
        Esther Ethel Eugenia Eunice Eva Eve Evelyn Ewa Fatima Fatma Felicia Fernanda Fiona Flora
        Florence Frances Francesca Françoise Freya Frida Gabriela Gabriella Gabrielle Gail Genevieve
        Geraldine Gertrude Gina Giovanna Gisela Giulia Gladys Gloria Grace Greta Gretchen Guadalupe
        Gwendolyn Hannah Hanna Harriet Hazel Heather Heidi Helen Helena Hélène Helga Henrietta Hilda
        Holly Ida Ilse Imogen Ines Inga Inge Ingrid Irene Irina Iris Irma Isabel Isabella Isabelle
        Ivana Ivy Jacqueline Jana Jane Janet Janice Jasmine Jean Jeanette Jeanne Jennifer Jenny
        Jessica Jill Joan Joanna Joanne Jocelyn Johanna Josefina Josephine Joyce Juana Juanita
        Judith Judy Julia Juliana Julie Juliet Juliette Justine Kaitlyn Karen Karin Karina Karla
        Katarzyna Kate Katharina Katherine Kathleen Kathryn Kathy Katie Katrin Kavita Kayla Keisha
        Khadija Kimberly Kirsten Klara Krista Kristen Kristin Kristina Lakshmi Lara Larissa Latoya
        Laura Lauren Laurie Layla Lea Leah Leila Lena Leonie Leonora Leticia Liliana Lillian Lily
        Linda Lindsay Lisa Livia Liz Lois Lola Loretta Lorena Lorraine Lotte Louisa Louise Lucia
        Luciana Lucie Lucille Lucy Ludmila Luisa Luna Lydia Lynn Mabel Madeleine Madeline Madison
        Magda Magdalena Maggie Maja Małgorzata Mandy Manuela Marcela Marcia Margaret Margarita
        Margot Marguerite Maria Mariana Marianne Marie Marilyn Marina Marion Marisa Marisol Marjorie
        Marlene Marta Martha Martina Mary Maryam Matilda Maureen Maya Megan Meghan Melanie Melinda
        Melissa Mercedes Meredith Mia Michelle Mildred Milena Millie Mina Minnie Miranda Miriam
        Molly Mona Monica Monika Monique Muriel Myra Myriam Myrtle Nadia Nadine Nancy Naomi Natalia
        Natalie Natasha Neha Nella Nicole Nina Noemi Nora Noreen Norma Nour Octavia Odette Olga
        Olive Olivia Oksana Ophelia Pamela Paola Patricia Patrizia Paula Paulina Pauline Payal Peggy
        Penelope Petra Phoebe Phyllis Pilar Pooja Priscilla Priya Rachel Rania Raquel Rebecca Regina
        Renata Renate Renee Rhonda Rita Roberta Rocío Romina Rosa Rosalie Rosalind Rosanna Rose
        Rosemary Roxanne Ruth Sabine Sabrina Sadie Sally Salma Samantha Sandra Sandy Sara Sarah
        Saskia Selena Selma Serena Shannon Sharon Sheila Shirley Shreya Sienna Sigrid Silvia Simone
        Sinéad Siobhan Sofia Sofie Solange Sonia Sonja Sophia Sophie Stacey Stefania Stella
        Stephanie Sue Sunita Susan Susanna Susanne Suzanne Svetlana Sylvia Sylvie Tabitha Tamara
        Tania Tanya Tara Tatiana Teresa Thelma Theresa Therese Tiffany Tina Tracy Trudy Ursula Ute
        Valentina Valeria Valerie Vanessa Vera Verena Veronica Veronika Véronique Victoria Viktoria
        Viola Violet Vivian Viviana Wanda Wendy Wilhelmina Wilma Winifred Xenia Ximena Yasmin
        Yasmine Yolanda Yvette Yvonne Zahra Zainab Zara Zeynep Zoe Zofia Zuzana""",
    ("latin", "m"): """
        Aaron Abdul Abdullah Abel Abraham Adam Adrian Adolfo Agustín Ahmad Ahmed Ahmet Alan Albert
        Alberto Aldo Alejandro Aleksander Alessandro Alex Alexander Alexandre Alexei Alfonso Alfred
        Alfredo Ali Alistair Allan Allen Alonso Alvaro Alvin Amadou Amir Amit Anatoly Anders Andreas
        Andrei Andrés André Andrew Andrzej Andy Angelo Angus Anil Anthony Antoine Anton Antonio
        Archibald Ariel Arjun Armando Arnaud Arnold Arthur Arturo Arun Arvind Ashok Augusto Austin
        Axel Barry Bartosz Bashir Basil Bastian Benedict Benjamin Bernard Bernardo Bernd Bernhard
        Bertrand Bilal Bill Björn Bob Bogdan Boris Brad Bradley Brandon Brendan Brent Brett Brian
        Bruce Bruno Bryan Burak Byron Caleb Calvin Carl Carlo Carlos Cecil Cedric Cem César Charles
        Charlie Chester Chinedu Christian Christoph Christophe Christopher Claude Claudio Clayton
        Clément Clifford Clinton Clive Clyde Colin Connor Conrad Constantin Corey Cornelius Craig
        Cristian Curtis Cyril Damian Damien Dan Daniel Daniele Danny Dario Darius Darrell Darren
        Darryl Dave David Davide Declan Deepak Denis Dennis Derek Dermot Desmond Detlef Diego Dieter
        Dietmar Dimitri Dirk Dmitri Dmitry Domingo Dominic Dominik Donald Donovan Doug Douglas
        Duncan Dustin Dwayne Dwight Earl Eduardo Edgar Edmund Edoardo Edward Edwin Efrain Egon Einar
        Elias Elijah Elliott Elmer Emanuel Emil Emile Emiliano Emilio Emmanuel Emre Enrico Enrique
        Eric Erich Erik Ernest Ernesto Ernst Erwin Esteban Ethan Étienne Eugene Evan Fabian Fabio
        Fabrice Farid Federico Felipe Felix Ferdinand Fernando Filip Filippo Florian Floyd Francesco
        Francis Francisco François Frank Franklin Franz Fred Frederick Fredrik Friedrich Fritz
        Gabriel Gareth Gary Gaston Gavin Geoffrey George Georg Georges Gerald Gerard Gerardo Gerhard
        Gianluca Gilbert Gilberto Gilles Giorgio Giovanni Giuseppe Glenn Gonzalo Gordon Graham Greg
        Gregor Gregory Grzegorz Guido Guillaume Guillermo Günther Gustav Gustavo Guy Hakan Hamza
        Hans Harald Harold Harry Harvey Hasan Hassan Héctor Heinrich Heinz Helmut Hendrik Henri
        Henrik Henry Herbert Herman Hermann Holger Horacio Horst Howard Hubert Hugh Hugo Humberto
        Hussein Ian Ibrahim Ignacio Igor Ikechukwu Imran Ingo Isaac Isaiah Ismail Ivan Ivar Jack
        Jacob Jacques Jaime Jakob Jakub James Jan Janusz Jared Jaroslav Jason Javier Jay Jeff
        Jeffrey Jens Jeremiah Jeremy Jerome Jerry Jesper Jesse Jesús Jim Jimmy Joachim João Joaquín
        Jochen Joe Joel Johan Johann Johannes John Johnny Jon Jonas Jonathan Jorge Jörg José Josef
        Joseph Josh Joshua Juan Jules Julian Julien Julio Julius Jürgen Justin Kamal Karim Karl
        Karsten Keith Kenneth Kevin Khalid Klaus Kofi Konrad Konstantin Krishna Krzysztof Kumar Kurt
        Kwame Kyle Lamar Lars Laurence Laurent Lawrence Lech Leif Leo Leon Leonard Leonardo Leopold
        Leroy Lester Levi Liam Lionel Lloyd Lorenzo Lothar Louis Luc Luca Lucas Luciano Ludwig Luigi
        Luis Lukas Luke Luther Maciej Magnus Mahmoud Malcolm Manfred Manoj Manuel Marc Marcel
        Marcello Marcelo Marcin Marco Marcos Marcus Marek Mariano Mario Marius Mark Marko Markus
        Marshall Martin Marvin Mateo Mateusz Mathias Mathieu Mats Matt Matteo Matthew Matthias
        Maurice Mauricio Maurizio Max Maxim Maximilian Maxime Mehmet Melvin Michael Michal Michel
        Michele Miguel Mihai Mike Mikhail Milan Miles Milos Milton Miroslav Mitchell Mohamed
        Mohammad Mohammed Mohan Moritz Morris Moses Moshe Muhammad Murat Mustafa Nathan Nathaniel
        Neil Nelson Niall Nicholas Nick Nicolas Niels Nigel Nikhil Nikola Nikolai Nikolaus Nils Noah
        Noel Norbert Norman Octavio Olaf Oleg Oleksandr Oliver Olivier Omar Orlando Oscar Oskar
        Osman Otto Owen Pablo Paolo Pascal Patrice Patrick Paul Paulo Pavel Pawel Pedro Per Percy
        Peter Petr Phil Philip Philipp Philippe Phillip Pierre Pieter Piotr Prakash Rafael Raffaele
        Rahul Rainer Raj Rajesh Ralf Ralph Ramesh Ramón Randall Randy Raphael Rashid Raúl Ravi
        Raymond Reginald Reinhard Rémi Renato René Reza Ricardo Riccardo Richard Rick Rico Robert
        Roberto Rodney Rodolfo Rodrigo Roger Rohan Roland Rolf Roman Romain Ron Ronald Ross Roy
        Ruben Rudolf Rudolph Rupert Russell Ryan Salvador Salvatore Sam Samir Samuel Sandeep Sander
        Sanjay Santiago Scott Sean Sebastian Sébastien Sergei Sergey Sergio Seth Shane Shaun Shawn
        Siegfried Sigmund Silvio Simon Slobodan Stanislav Stanley Stefan Stefano Stephan Stephen
        Steve Steven Stewart Stuart Sunil Suresh Sven Sylvain Tadeusz Tariq Ted Terrence Theodor
        Theodore Thibault Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Tomasz Tommaso
        Tommy Tony Torsten Travis Trevor Tristan Troy Tyler Tyrone Udo Ulrich Umberto Uwe Václav
        Valentin Vernon Victor Vijay Viktor Vikram Vincent Vincenzo Vinod Vito Vittorio Vivek
        Vladimir Volker Walter Warren Wayne Werner Wesley Wilfred Wilhelm Willem William Willie
        Winston Wojciech Wolfgang Xavier Yannick Yiannis Youssef Yuri Yusuf Yves Zachary Zbigniew
        Zoltan""",
    ("latin", "n"): """
        Addison Alexis Ashton Avery Bailey Blair Cameron Casey Chris Dana Devon Dominique Dylan Eden
        Ellis Emerson Finley Frankie Harper Hayden Jackie Jaden Jamie Jody Jordan Jude Kai Kelly
        Kendall Kerry Kim Lee Leslie Logan Lou Mackenzie Micah Morgan Nicky Parker Pat Peyton Quinn
        Reese Riley Robin Rowan Sacha Sasha Sidney Skyler Stevie Taylor Terry Toni Tracey Val""",
    ("cyrillic", "f"): """
        Агата Аделина Александра Алина Алиса Алла Алёна Альбина Анастасия Ангелина Анжела Анна
        Антонина Арина Валентина Валерия Варвара Василиса Вера Вероника Виктория Галина Дарья Диана
        Дина Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Злата Зоя Инна Ирина Карина Кира
        Клавдия Клара Кристина Ксения Лариса Лидия Лилия Людмила Маргарита Марина Мария Марьяна
        Милана Надежда Наталия Наталья Нелли Ника Нина Оксана Олеся Ольга Полина Раиса Регина Римма
        Роза Светлана Снежана София Софья Таисия Тамара Татьяна Ульяна Фаина Эвелина Элеонора
        Эльвира Эмма Юлия Яна Ярослава""",
    ("cyrillic", "m"): """
        Адам Александр Алексей Альберт Анатолий Андрей Антон Аркадий Арсений Артур Артём Богдан
        Борис Вадим Валентин Валерий Василий Вениамин Виктор Виталий Владимир Владислав Всеволод
        Вячеслав Геннадий Георгий Герман Глеб Григорий Даниил Данила Демьян Денис Дмитрий Евгений
        Егор Ефим Захар Иван Игнат Игорь Илья Иосиф Кирилл Константин Лев Леонид Макар Максим Марат
        Марк Матвей Мирон Михаил Назар Никита Николай Олег Оскар Остап Павел Платон Прохор Пётр
        Радик Рашид Ринат Роман Ростислав Руслан Рустам Савелий Святослав Семён Сергей Станислав
        Степан Тарас Тимофей Тимур Фёдор Филипп Эдуард Эльдар Юрий Яков Ярослав""",
}
GIVEN = {group: tuple(names.split()) for group, names in GIVEN.items()}
